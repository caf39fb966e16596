"""Personal data in texts: fixed patterns, and further spans found by weak supervision.

Four fixed patterns (e-mail, IP address, payment card, phone) always count.  Other
candidates, access tokens and phone numbers without a country code, are
judged by labelers that may each be wrong: a shape pattern, a gazetteer of telling words,
and the context before the span.  How often the labelers agree over the whole corpus lets
expectation-maximisation estimate how reliable each is.  Its verdicts train a small span
classifier, which decides also where labelers abstain.

Labelers and classifier see only a few discrete features, so the corpus reduces to a short
table of counts, and fitting costs the same at any size.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A digit before the start would have been part of the match, so none may stand there.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Candidates beyond the fixed patterns.
SECRET = re.compile(r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*[0-9])[A-Za-z0-9_/+-]{20,}+")
LOCAL_PHONE = re.compile(r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])")
#: Words that announce a secret or a phone number, in English, German, French and Spanish.
SECRET_WORDS = frozenset((
    "token", "key", "secret", "password", "passwd", "apikey", "api_key", "bearer", "credential",
    "schlüssel", "passwort", "kennwort", "geheimnis", "zugangsdaten",
    "jeton", "clé", "passe", "identifiant",
    "clave", "contraseña", "secreto", "credencial", "llave"))
PHONE_WORDS = frozenset((
    "phone", "tel", "telephone", "call", "fax", "mobile", "contact",
    "telefon", "anruf", "anrufen", "handy", "rufnummer", "mobil", "kontakt",
    "téléphone", "appeler", "appelez", "portable", "joindre",
    "teléfono", "telefono", "llamar", "llame", "móvil", "contacto"))
TELLING = re.compile(r"[^\W\d]+")
LABELERS = 3

CANDIDATES = "array<struct<kind: string, start: int, stop: int, votes: string, shape: string>>"
CANDIDATE = pa.list_(pa.struct([
    ("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("votes", pa.string()), ("shape", pa.string())]))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping e-mail addresses, found from their `@` signs."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        done = found.end() if found else at + 1
        if found:
            yield start, done
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    """Whether a number has a valid Luhn check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns by kind, then start, in code points."""
    spans = [("email", a, b) for a, b in emails(text)]
    spans += (("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += (("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15)
    return spans


def _merged(spans: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """The stretches of text that the spans cover, in order."""
    out: list[tuple[int, int]] = []
    for _, start, stop in sorted(spans, key=lambda s: s[1]):
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((start, stop))
    return out


def other_candidates(text: str, taken: list[tuple[str, int, int]]) -> Iterator[dict]:
    """Candidates outside the fixed spans, with a vote (y, n or - for none) of each labeler."""
    fixed = _merged(taken)
    for kind, pattern, telling in (("secret", SECRET, SECRET_WORDS), ("phone_local", LOCAL_PHONE, PHONE_WORDS)):
        for m in pattern.finditer(text):
            start, stop = m.span()
            at = bisect_left(fixed, (stop,)) - 1
            if at >= 0 and fixed[at][1] > start:
                continue
            before = text[max(0, start - 24):start]
            near = set(TELLING.findall(before.lower()))
            digits = sum(c.isdigit() for c in m[0]) / len(m[0])
            regular = len(m[0]) >= 32 if kind == "secret" else "(" in m[0]
            votes = (
                "y" if regular and digits > 0.1 else "n",
                "y" if near & telling else "-",
                "y" if re.search(r"[=:]\s*[\"']?$", before) else "n" if re.search(r"[/.]$", before) else "-")
            shape = f"{min(int(digits * 4), 3)}{min(len(m[0]) // 16, 3)}{int(m[0].lower() == m[0])}"
            yield {"kind": kind, "start": start, "stop": stop, "votes": "".join(votes), "shape": shape}


def find_candidates(texts: pa.Array) -> pa.Array:
    """All spans of each text: fixed ones with votes `base`, others with their labelers' votes."""
    out = []
    for value in texts:
        text = value.as_py() or ""
        base = base_spans(text)
        found = [{"kind": k, "start": a, "stop": b, "votes": "base", "shape": ""} for k, a, b in base]
        out.append([*found, *other_candidates(text, base)])
    return pa.array(out, CANDIDATE)


def candidates(text: Column) -> Column:
    """The spans of a text that may hold personal data; none for a null or empty text."""
    return F.arrow_udf(find_candidates, CANDIDATES)(text)


@dataclass(frozen=True)
class SpanClassifier:
    """Probability that a candidate is personal data, by kind, votes and shape."""

    chance: Mapping[tuple[str, str, str], float]

    def good(self) -> set[tuple[str, str, str]]:
        return {cell for cell, chance in self.chance.items() if chance >= 0.5}

    def accepts(self, span: Column) -> Column:
        """Whether a candidate counts: fixed patterns always, others from a probability of one half."""
        good = [F.lit("|".join(cell)) for cell in self.good()]
        cell = F.concat_ws("|", span["kind"], span["votes"], span["shape"])
        return (span["votes"] == "base") | (cell.isin(good) if good else F.lit(False))


def fit_classifier(found: DataFrame, column: str, rounds: int = 50) -> SpanClassifier:
    """Estimate the labelers' reliability over all candidates in `column`, then fit the classifier.

    Only counts by kind, votes and shape reach Spark's driver: at most a few hundred rows.
    """
    cells = (found.select(F.explode(column).alias("c")).select("c.*").where("votes <> 'base'")
             .groupBy("kind", "votes", "shape").count().orderBy("kind", "votes", "shape").collect())
    chance: dict[tuple[str, str, str], float] = {}
    for kind in sorted({c["kind"] for c in cells}):
        own = [c for c in cells if c["kind"] == kind]
        counts = np.array([c["count"] for c in own], float)
        votes = np.array([[{"y": 1, "n": 0, "-": 2}[v] for v in c["votes"]] for c in own])
        truth = estimate_truth(votes, counts, rounds)
        features = np.array([[1.0, *(v == "y" for v in c["votes"]), *(v == "n" for v in c["votes"]),
                              *(int(d) / 3 for d in c["shape"])] for c in own])
        weights = np.zeros(features.shape[1])
        for _ in range(2000):
            miss = truth - 1 / (1 + np.exp(-features @ weights))
            weights += 0.5 * (features.T @ (miss * counts) / counts.sum() - 1e-3 * weights)
        for c, p in zip(own, 1 / (1 + np.exp(-features @ weights)), strict=True):
            chance[kind, c["votes"], c["shape"]] = float(p)
    return SpanClassifier(chance)


def estimate_truth(votes: np.ndarray, counts: np.ndarray, rounds: int) -> np.ndarray:
    """Probability that each row of votes (0 no, 1 yes, 2 none) is about a true span.

    Expectation-maximisation over the labelers' answers given the hidden truth, begun from
    the majority; labelers are taken as independent and better than chance.
    """
    yes, no = (votes == 1).sum(axis=1), (votes == 0).sum(axis=1)
    truth = (yes + 0.5) / (yes + no + 1)
    for _ in range(rounds):
        prior = (truth @ counts + 1) / (counts.sum() + 2)
        log_odds = np.full(len(votes), np.log(prior / (1 - prior)))
        for labeler in votes.T:
            for answer in range(3):
                given = labeler == answer
                if_true = ((truth * counts)[given].sum() + 1) / (truth @ counts + 3)
                if_false = (((1 - truth) * counts)[given].sum() + 1) / ((1 - truth) @ counts + 3)
                log_odds[given] += np.log(if_true / if_false)
        truth = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return truth


def with_spans(docs: DataFrame, text: str = "text", out: str = "spans") -> DataFrame:
    """`docs` with the array `out` of personal data: kind, start and stop (exclusive) in code points.

    Reads the texts twice: once to fit the classifier on all candidates, once to apply it.
    """
    classifier = fit_classifier(docs.select(candidates(F.col(text)).alias("_found")), "_found")
    kept = F.filter(candidates(F.col(text)), classifier.accepts)
    return docs.withColumn(out, F.transform(kept, lambda c: F.struct(
        c["kind"].alias("kind"), c["start"].alias("start"), c["stop"].alias("stop"))))


def redact(text: str, spans: list[dict]) -> str:
    """The text with its spans replaced by their kind, as in [email]; overlapping spans merge."""
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["stop"])):
        if span["start"] >= done:
            parts += text[done:span["start"]], f"[{span['kind']}]"
        done = max(done, span["stop"])
    return "".join((*parts, text[done:]))


def without_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with all personal data in the texts replaced by its kind; a null text stays null.

    Spans are found and replaced in one go, so a task needs one Python worker only.
    """
    good = fit_classifier(docs.select(candidates(F.col(text)).alias("_found")), "_found").good()

    @F.arrow_udf("string")
    def hide(texts: pa.Array) -> pa.Array:
        out = []
        for value, found in zip(texts, find_candidates(texts), strict=True):
            spans = [s for s in found.as_py() if s["votes"] == "base" or (s["kind"], s["votes"], s["shape"]) in good]
            out.append(redact(value.as_py(), spans) if spans else value.as_py())
        return pa.array(out, pa.string())

    return docs.withColumn(text, hide(text))
