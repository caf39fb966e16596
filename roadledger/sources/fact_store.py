"""The published fact table: per-year Parquet folders behind a pointer table.

Plain Parquet has no transactions and Spark refuses to overwrite a table
it is reading, so each publish writes the new content of its years to a
fresh version folder first and only then appends one small pointer file
naming, per year, the folder that now holds it.  Appending that file is
the commit: a reader resolves every year to its latest pointer and so sees
a year either wholly before or wholly after a publish, never a mix.

Pointers may name any Parquet location holding fact rows (for example the
table a store was started from); a year is read from its location with a
``dead_year`` filter, which Parquet pushes down.  Pointer rows also record
the deliveries a publish applied and a batch tag, so a replayed or resumed
load can tell what is already in the table.

Each publish makes the next version of its years.  Old versions stay until
``remove_superseded``; a reader who needs one for longer holds a lease on it.
A view that names the table in SQL moves with every publish.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadledger.schema import COMPRESSION, FACT_COLUMNS, FACT_SCHEMA, MERGE_KEY, PLACE_ORDER
from roadledger.sources.workspace import path_exists, remove_own_path

#: The name of the table in SQL, and the view property that says which store it shows.
FACT_VIEW = "fact_accidents"
STORE_PROPERTY = "roadledger.store"
#: A reader that ended without giving its lease back blocks a version for so long.
LEASE_SECONDS = 24 * 3600

#: Folders of year versions that this process wrote; only these may be removed.
_written_here: set[str] = set()

POINTER_SCHEMA = T.StructType(
    [
        T.StructField("dead_year", T.LongType(), False),
        T.StructField("location", T.StringType(), True),
        T.StructField("seq", T.LongType(), False),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("file_ids", T.ArrayType(T.LongType()), True),
        T.StructField("batch_tag", T.StringType(), True),
        T.StructField("version", T.LongType(), True),
    ]
)


class FactStore:
    """A fact table rooted at ``root`` (``root/data`` versions, ``root/pointers``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.pointer_path = f"{self.root}/pointers"
        self.data_path = f"{self.root}/data"
        # Latest (location, seq, version) per year as last read or written by this
        # object; the store has one writer, so its own publishes keep it exact.
        self._latest: dict[int, tuple[str | None, int, int]] | None = None

    # -- pointers ---------------------------------------------------------
    def pointers(self) -> DataFrame:
        if not path_exists(self.spark, self.pointer_path):
            return self.spark.createDataFrame([], POINTER_SCHEMA)
        return self.spark.read.schema(POINTER_SCHEMA).parquet(self.pointer_path)

    def current_pointers(self) -> list[Row]:
        """Latest pointer per year: one small row per year, collected as metadata."""
        if self._latest is None:
            latest = self.pointers().groupBy("dead_year").agg(
                F.max_by(F.struct("location", "seq"), "seq").alias("p"), F.max("version").alias("version")
            )
            rows = latest.select("dead_year", "p.location", "p.seq", F.coalesce("version", F.lit(0)).alias("version")).collect()
            self._latest = {int(r["dead_year"]): (r["location"], int(r["seq"]), int(r["version"])) for r in rows}
        return [Row(dead_year=y, location=loc) for y, (loc, *_) in sorted(self._latest.items())]

    def applied_files(self) -> DataFrame:
        """Deliveries whose rows some publish has applied (``file_id``)."""
        return self.pointers().select(F.explode("file_ids").alias("file_id")).distinct()

    def locations_before(self, tag: str, years: list[int]) -> dict[int, str | None]:
        """Where ``years`` were before the publishes tagged ``tag``.

        Raises ValueError if another load published one of them since the first of those.
        """
        ours = F.col("batch_tag").eqNullSafe(tag)
        rows = (
            self.pointers().where(F.col("dead_year").isin(years)).groupBy("dead_year")
            .agg(
                F.max_by(F.when(~ours, F.col("location")), F.when(~ours, F.col("seq"))).alias("location"),
                F.max(F.when(~ours, F.col("seq"))).alias("before"),
                F.min(F.when(ours, F.col("seq"))).alias("since"))
            .collect()
        )
        mixed = sorted(r["dead_year"] for r in rows if None not in (r["before"], r["since"]) and r["before"] > r["since"])
        if mixed:
            raise ValueError(f"another load published the years {mixed} after {tag} did; start it in a new workspace")
        return {int(r["dead_year"]): r["location"] for r in rows}

    def _next_seq(self) -> int:
        """A publish sequence number above every one this store has seen, even if the clock steps back."""
        self.current_pointers()
        seen = max((seq for _, seq, _ in self._latest.values()), default=0)
        return max(time.time_ns(), seen + 1)

    def _append_pointers(self, rows: list[tuple]) -> None:
        if not rows:
            return
        self.current_pointers()
        df = self.spark.createDataFrame(rows, POINTER_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(self.pointer_path)
        for year, location, seq, *_, version in rows:
            newest = max(version, self._latest.get(int(year), (None, 0, 0))[2])
            self._latest[int(year)] = (location, int(seq), newest)
        if self._is_named():
            self.create_view()

    def latest_version(self, year: int) -> int:
        """The number of the year's newest version; 0 if it has none."""
        self.current_pointers()
        return self._latest.get(year, (None, 0, 0))[2]

    # -- reading ----------------------------------------------------------
    def years(self) -> list[int]:
        return sorted(r["dead_year"] for r in self.current_pointers() if r["location"] is not None)

    def read(self, years: list[int] | None = None) -> DataFrame:
        """The current table, or only ``years`` of it (other years are never scanned)."""
        current = {int(r["dead_year"]): r["location"] for r in self.current_pointers()}
        return self._read({y: at for y, at in current.items() if years is None or y in years})

    def read_before(self, tag: str, years: list[int]) -> DataFrame:
        """``years`` as they were before the publishes tagged ``tag``."""
        return self._read(self.locations_before(tag, years))

    def _read(self, locations: dict[int, str | None]) -> DataFrame:
        by_location: dict[str, list[int]] = {}
        for year, location in locations.items():
            if location is not None:
                by_location.setdefault(location, []).append(year)
        out = None
        for location, ys in sorted(by_location.items()):
            part = (
                self.spark.read.schema(FACT_SCHEMA)
                .parquet(location)
                .where(F.col("dead_year").isin(ys))
                .select(*FACT_COLUMNS)
            )
            out = part if out is None else out.unionByName(part)
        if out is None:
            return self.spark.createDataFrame([], FACT_SCHEMA)
        return out

    @contextmanager
    def reading(self, years: list[int] | None = None) -> Iterator[DataFrame]:
        """The current table, or ``years`` of it, none of whose files is removed until the block ends."""
        lease = f"{self.root}/leases/{uuid.uuid4().hex}"
        while True:
            held = [p["location"] for p in self.current_pointers() if p["location"] and (years is None or p["dead_year"] in years)]
            rows = [(location, time.time() + LEASE_SECONDS) for location in held]
            self.spark.createDataFrame(rows, "location string, until double").coalesce(1).write.mode("overwrite").parquet(lease)
            # A version may have been replaced and removed before the lease was there.
            if all(path_exists(self.spark, location) for location in held):
                break
            self._latest = None
        try:
            yield self.read(years)
        finally:
            remove_own_path(self.spark, lease)

    def _is_named(self) -> bool:
        if not self.spark.catalog.tableExists(FACT_VIEW):
            return False
        found = self.spark.sql(f"SHOW TBLPROPERTIES {FACT_VIEW}").where(F.col("key") == STORE_PROPERTY).collect()
        return [r["value"] for r in found] == [self.root]

    def create_view(self, name: str = FACT_VIEW, instead: dict[str, list[int]] | None = None) -> None:
        """Create or replace the SQL view `name` over the current version of every year.

        The view named FACT_VIEW then follows all publishes of this store.  ``instead`` maps queries
        to the years that are shown by them until the next publish.
        """
        by_location: dict[str, list[int]] = {}
        replaced = {year for years in (instead or {}).values() for year in years}
        for pointer in self.current_pointers():
            if pointer["location"] is not None and pointer["dead_year"] not in replaced:
                by_location.setdefault(pointer["location"], []).append(int(pointer["dead_year"]))
        if not by_location and not instead:
            empty = f"{self.data_path}/empty"
            self.spark.createDataFrame([], FACT_SCHEMA).write.mode("ignore").parquet(empty)
            by_location[empty] = [0]
        sources = {f"parquet.`{location}`": years for location, years in sorted(by_location.items())}
        sources |= {f"({query})": years for query, years in (instead or {}).items()}
        parts = (
            f"SELECT {', '.join(FACT_COLUMNS)} FROM {source} WHERE dead_year IN ({', '.join(map(str, years))})"
            for source, years in sources.items())
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{STORE_PROPERTY}' = '{self.root}') AS {' UNION ALL '.join(parts)}")

    # -- writing ----------------------------------------------------------
    def adopt(self, location: str, years: list[int]) -> None:
        """Start (or extend) the store with ``years`` read in place from ``location``."""
        seq = self._next_seq()
        self._append_pointers([(int(y), location, seq, None, [], None, 0) for y in years])

    def _write(self, rows: DataFrame, *parts: str, ranged: bool = False) -> str:
        """Write ``rows`` to a fresh version folder, by year and ``parts``; returns the folder.

        A rebalance by year lets adaptive execution size the files: a small year gets
        one file, a large one is split into files of the advisory size.  Rows that are
        ``ranged`` by year already are written as they lie, which saves that shuffle.
        """
        version = f"{self.data_path}/v={time.time_ns()}-{uuid.uuid4().hex[:8]}"
        by_year = rows.withColumn("year_part", F.col("dead_year"))
        (
            (by_year if ranged else by_year.hint("rebalance", "year_part"))
            .sortWithinPartitions("year_part", *parts, *PLACE_ORDER)
            .write.mode("errorifexists")
            .option("compression", COMPRESSION)
            .partitionBy("year_part", *parts)
            .parquet(version)
        )
        return version

    def _switch(
        self, folders: dict[int, str], run_id: int | None, file_ids: dict[int, list[int]] | None, batch_tag: str | None
    ) -> None:
        """Make each year's folder its current version, all at once; one that is absent has no rows."""
        seq = self._next_seq()
        entries = []
        for year, folder in folders.items():
            location = folder if path_exists(self.spark, folder) else None
            _written_here.add(folder)
            version = self._latest.get(year, (None, 0, 0))[2] + 1
            ids = [int(i) for i in (file_ids or {}).get(year, [])]
            entries.append((year, location, seq, run_id, ids, batch_tag, version))
        self._append_pointers(entries)

    def publish(
        self,
        rows: DataFrame,
        years: list[int],
        run_id: int | None = None,
        file_ids: dict[int, list[int]] | None = None,
        batch_tag: str | None = None,
        ranged: bool = False,
    ) -> None:
        """Replace ``years`` with ``rows`` (which must hold exactly those years' new content).

        The rows are written to a fresh version folder partitioned by year;
        then one pointer file switches all ``years`` at once.  ``ranged`` says that the
        rows are ranged by year, as those of a merge are.
        """
        if years:
            version = self._write(rows.select(*FACT_COLUMNS), ranged=ranged)
            self._switch({int(y): f"{version}/year_part={int(y)}" for y in years}, run_id, file_ids, batch_tag)

    def publish_versions(self, versions: list[tuple[DataFrame, dict[int, tuple[int, int]]]], run_id: int | None = None) -> None:
        """Add several versions of some years, oldest first, and then make the last ones current, all at once.

        Each entry has the rows and, per year, the version's number and the delivery that made it.
        """
        seq, entries = self._next_seq(), []
        for later, (rows, made) in enumerate(versions):
            written = self._write(rows.select(*FACT_COLUMNS))
            for year, (version, file_id) in made.items():
                folder = f"{written}/year_part={year}"
                _written_here.add(folder)
                location = folder if path_exists(self.spark, folder) else None
                entries.append((year, location, seq + later, run_id, [file_id], None, version))
        self._append_pointers(entries)

    def publish_merge(
        self, merged: DataFrame, years: list[int], run_id: int | None = None, file_ids: dict[int, list[int]] | None = None
    ) -> tuple[list[int], DataFrame | None]:
        """Publish the rows of ``merge_rows``, but for years with a conflict, which keep their version.

        Returns those years and their conflicting keys, which are read from ``conflicts`` beside
        the written rows.  Rows and conflicts come out of the same pass over the merge's inputs.
        """
        counts = [F.when(F.col("conflict"), F.col(c)).alias(c) for c in ("target_rows", "source_rows")]
        version = self._write(merged.select(*FACT_COLUMNS, "conflict", *counts), "conflict", ranged=True)
        folders = {int(y): f"{version}/year_part={int(y)}" for y in years}
        failed = [y for y, folder in folders.items() if path_exists(self.spark, f"{folder}/conflict=true")]
        _written_here.update(folders[y] for y in failed)
        self._switch({y: f"{folder}/conflict=false" for y, folder in folders.items() if y not in failed}, run_id, file_ids, None)
        if not failed:
            return [], None
        keys = self.spark.read.schema("dead_id string, dead_year long, target_rows long, source_rows long").parquet(
            *[f"{folders[y]}/conflict=true" for y in failed])
        return failed, keys.select(*MERGE_KEY, "target_rows", "source_rows").distinct()

    def publish_undisputed(
        self, rows: DataFrame, years: list[int], run_id: int | None = None, file_ids: dict[int, list[int]] | None = None
    ) -> DataFrame:
        """Replace ``years`` by the rows without ``disputed``; returns the others, written beside them."""
        version = self._write(rows.select(*FACT_COLUMNS, "disputed"), "disputed")
        folders = {int(y): f"{version}/year_part={int(y)}" for y in years}
        self._switch({y: f"{folder}/disputed=false" for y, folder in folders.items()}, run_id, file_ids, None)
        aside = [f for f in (f"{folder}/disputed=true" for folder in folders.values()) if path_exists(self.spark, f)]
        return self.spark.read.schema(FACT_SCHEMA).parquet(*aside) if aside else self.spark.createDataFrame([], FACT_SCHEMA)

    # -- versions ---------------------------------------------------------
    def versions(self, keep: int = 2) -> DataFrame:
        """The latest ``keep`` versions of every year: where they are and which delivery made them."""
        made = self.pointers().groupBy("dead_year", "version").agg(
            F.max_by(F.struct("location", "file_ids"), "seq").alias("made"), F.max("seq").alias("seq"))
        turn = F.row_number().over(W.partitionBy("dead_year").orderBy(F.desc("seq")))
        return made.withColumn("turn", turn).where(F.col("turn") <= keep).select(
            "dead_year", "version", "made.location", F.get("made.file_ids", 0).alias("file_id"), (F.col("turn") == 1).alias("is_current"))

    def roll_back(self, years: list[int]) -> None:
        """Make the previous version of ``years`` current again, where there is one."""
        seq = self._next_seq()
        before = self.versions().where(~F.col("is_current") & F.col("dead_year").isin(years)).collect()
        self._append_pointers([(r["dead_year"], r["location"], seq, None, [], None, r["version"]) for r in before])

    def remove_superseded(self, keep: int = 2) -> list[str]:
        """Remove year versions older than the latest ``keep``, unless someone holds a lease on them.

        Only folders that this process wrote are removed.  Those that earlier processes left are
        returned, for whoever cleans the storage.
        """
        kept = {r["location"] for r in self.versions(keep).collect()}
        leases = f"{self.root}/leases"
        if path_exists(self.spark, leases):
            held = self.spark.read.schema("location string, until double").option("recursiveFileLookup", True).parquet(leases)
            kept |= {r["location"] for r in held.where(F.col("until") > time.time()).collect()}
        own = {folder for folder in _written_here if folder.startswith(f"{self.data_path}/")}
        for folder in own - kept:
            remove_own_path(self.spark, folder)
        _written_here.difference_update(own - kept)
        named = self.pointers().where(F.col("location").startswith(f"{self.data_path}/")).select("location").distinct().collect()
        return sorted(p for p in {r["location"] for r in named} - kept if path_exists(self.spark, p))

    def describe_versions(self, keep: int = 2) -> DataFrame:
        """The kept versions with their number of rows: ``dead_year``, ``version``, ``file_id``, ``row_count``, ``is_current``."""
        kept = self.versions(keep).collect()
        if not kept:
            return self.spark.createDataFrame([], "dead_year long, version long, file_id long, row_count long, is_current boolean")
        out = None
        for r in kept:
            rows = self._read({r["dead_year"]: r["location"]})
            one = rows.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(r["dead_year"]).cast("long").alias("dead_year"), F.lit(r["version"]).cast("long").alias("version"),
                F.lit(r["file_id"]).cast("long").alias("file_id"), "row_count", F.lit(r["is_current"]).alias("is_current"))
            out = one if out is None else out.unionByName(one)
        return out
