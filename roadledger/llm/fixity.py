"""Fixity audit of replicated web archives with hash trees.

Each archive is a run of WARC records at byte offsets.  The leaves of its tree are
hashes of offset ranges; each higher node hashes the nodes below it in order.  Two
replicas are compared from the roots down, and only branches that differ are followed,
so an audit of intact copies ends at the roots and damage is narrowed to records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .storage import saved

#: Bytes of archive under one leaf, and children of a node.
LEAF_BYTES = 64 * 1024
FANOUT = 16
#: Levels above the leaves; the top one holds an archive of up to 64 KiB * 16**6 (1 TiB).
LEVELS = 6


def warc_record(uri: Column, payload: Column) -> Column:
    """A WARC 1.1 resource record as bytes; its id is made from the URI and the payload.

    A null URI or payload counts as empty.
    """
    uri, payload = F.coalesce(uri, F.lit("")), F.coalesce(payload.cast("binary"), F.lit(b""))
    digest = F.sha2(F.concat(F.encode(uri, "UTF-8"), payload), 256)
    line = "\r\n"
    head = F.concat(
        F.lit(f"WARC/1.1{line}WARC-Type: resource{line}WARC-Record-ID: <urn:sha256:"), digest,
        F.lit(f">{line}WARC-Target-URI: "), uri, F.lit(f"{line}Content-Length: "),
        F.octet_length(payload).cast("string"), F.lit(line * 2))
    return F.concat(F.encode(head, "UTF-8"), payload, F.lit(b"\r\n\r\n"))


def record_hashes(records: DataFrame) -> DataFrame:
    """archive, offset, length and hash of each record in `records` (archive, offset, content).

    The hash covers the offset and the content.  A null content counts as lost bytes:
    length 0.  Exact copies of a row count once.
    """
    content = F.coalesce(F.col("content"), F.lit(b""))
    return records.select(
        "archive", "offset", F.octet_length(content).cast("long").alias("length"),
        F.sha2(F.concat(F.encode(F.concat_ws(":", F.col("offset")), "UTF-8"), content), 256).alias("hash"),
    ).distinct()


def hash_tree(hashes: DataFrame) -> DataFrame:
    """Nodes (archive, level, node, hash) over record hashes; level 0 holds the leaves.

    A leaf covers the records that start in its range of LEAF_BYTES bytes, so it gathers
    only as many hashes as fit there, and a higher node gathers at most FANOUT.
    """
    def combined(order: str) -> Column:
        parts = F.sort_array(F.collect_list(F.struct(order, "hash")))
        return F.sha2(F.array_join(F.transform(parts, lambda p: p["hash"]), ""), 256).alias("hash")

    level = hashes.groupBy("archive", F.expr(f"`offset` div {LEAF_BYTES}").alias("node")).agg(combined("offset"))
    tree = level = saved(level)
    tree = tree.withColumn("level", F.lit(0))
    for number in range(1, LEVELS + 1):
        level = (level.withColumnRenamed("node", "below")
                 .groupBy("archive", F.expr(f"below div {FANOUT}").alias("node")).agg(combined("below")))
        tree = tree.unionByName(level.withColumn("level", F.lit(number)))
    return tree.select("archive", "level", "node", "hash")


def differing_leaves(tree: DataFrame, other: DataFrame) -> DataFrame:
    """Leaves (archive, node) that differ, found from the roots down.

    Each step compares only the children of nodes that differed above.  A node that one
    replica lacks differs.
    """
    suspects = None
    for level in range(LEVELS, -1, -1):
        ours, theirs = (t.where(F.col("level") == level).drop("level") for t in (tree, other))
        if suspects is not None:
            above = suspects.select("archive", F.col("node").alias("above"))
            ours, theirs = (
                t.withColumn("above", F.expr(f"node div {FANOUT}"))
                .join(above, ["archive", "above"], "left_semi").drop("above") for t in (ours, theirs))
        suspects = (
            ours.withColumn("side", F.lit(1)).unionByName(theirs.withColumn("side", F.lit(2)))
            .groupBy("archive", "node")
            .agg(F.count("*").alias("sides"), F.min("hash").alias("low"), F.max("hash").alias("high"))
            .where("sides < 2 or low <> high").select("archive", "node"))
        suspects = saved(suspects)
    return suspects


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Every record of either copy with its state in the replica.

    Returns archive, offset, length, hash, replica_length, replica_hash and state:
    `intact`, `damaged` (other bytes), `missing` (only in the original) or `extra`
    (only in the replica).  Both inputs have archive, offset and content; no record
    may lack its archive or offset, and such rows are ignored.  Only records under
    differing leaves are compared one by one.  If several records start at one offset, equal
    ones are intact and the others are paired in the order of their hashes.
    """
    ours, theirs = (saved(record_hashes(r.dropna(subset=["archive", "offset"]))) for r in (original, replica))
    leaves = differing_leaves(hash_tree(ours), hash_tree(theirs))
    leaf = F.expr(f"`offset` div {LEAF_BYTES}")
    keys = ["archive", "node"]
    intact = ours.withColumn("node", leaf).join(leaves, keys, "left_anti").select(
        "archive", "offset", "length", "hash", F.col("length").alias("replica_length"),
        F.col("hash").alias("replica_hash"), F.lit("intact").alias("state"))
    ours, theirs = (t.withColumn("node", leaf).join(leaves, keys, "left_semi").drop("node") for t in (ours, theirs))
    turn = F.row_number().over(W.partitionBy("archive", "offset", "unequal").orderBy("hash"))
    exact = ["archive", "offset", "hash"]

    def numbered(own: DataFrame, other: DataFrame) -> DataFrame:
        """`own` with the hash where `other` has the same record, and else the record's turn at its offset."""
        found = own.join(other.select(*exact, F.lit(False).alias("unequal")), exact, "left")
        found = found.withColumn("unequal", F.coalesce("unequal", F.lit(True)))
        return found.withColumn("pair", F.when(F.col("unequal"), turn.cast("string")).otherwise(F.col("hash"))).drop("unequal")

    compared = numbered(ours, theirs).join(
        numbered(theirs, ours).withColumnsRenamed({"length": "replica_length", "hash": "replica_hash"}),
        ["archive", "offset", "pair"], "full")
    state = (F.when(F.col("replica_hash").isNull(), "missing").when(F.col("hash").isNull(), "extra")
             .when(F.col("hash") == F.col("replica_hash"), "intact").otherwise("damaged"))
    return intact.unionByName(compared.select(
        "archive", "offset", "length", "hash", "replica_length", "replica_hash", state.alias("state")))
