"""Token counts and token ids of whole texts.

Texts repeat their words, so each Python worker merges every distinct piece of text
once, in batches (see `ragged_bpe`), and remembers the result in a table of bounded
size.  Both functions are Arrow UDFs: only the text column travels to Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property, lru_cache
from itertools import chain
from threading import RLock, Timer
from typing import Self

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .ragged_bpe import RaggedBpe

#: Distinct pieces that a worker remembers for good (about 450 bytes each); later ones are
#: dropped again after use.  The first ones to come are mostly the frequent ones.
REMEMBERED = 300_000
#: Seconds after a task's end at which an unused table is emptied.
IDLE_SECONDS = 3
#: Pieces merged at once.
BATCH = 20_000

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space with the run of other characters after it: no token crosses such a border.
PIECES = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: The pre-tokens of byte-level vocabularies.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"

#: Characters at which Python splits words but the library does not.
SEPARATORS = re.compile("[\x1c-\x1f]")
WORDS = re.compile("[^ \t\n\r]+")
#: Words of Latin letters, digits and signs, without apostrophes or special tokens ("<|").
PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ0-9!-&(-/:;=-@\[-`{-~]+")
#: What a byte of a lower-case plain word belongs to: a run of signs (0) or letters (1), a digit
#: of its own (2), or the line feed between words (3).
KIND = np.zeros(256, np.uint8)
KIND[ord("a"):ord("z") + 1] = KIND[128:] = 1
KIND[ord("0"):ord("9") + 1] = 2
KIND[ord("\n")] = 3


class Remembered:
    """Results by piece of text, of bounded size.

    `known` is a plain dictionary of plain values, which Python's garbage collector passes over.
    """

    def __init__(self, path: str):
        self.known: dict = {}
        self.rules = RaggedBpe(path)
        self.passing: list[str] = []
        self.lock, self.tasks = RLock(), 0

    @contextmanager
    def in_use(self) -> Iterator[Self]:
        """The table for one task.  It is emptied when no other task has come for a while.

        Spark keeps idle Python workers, and their tables would take the room of later stages.
        """
        with self.lock:
            self.tasks += 1
            yield self
        timer = Timer(IDLE_SECONDS, self.forget, [self.tasks])
        timer.daemon = True
        timer.start()

    def forget(self, tasks: int) -> None:
        """Empty the table unless a task has used it since it had served `tasks` of them."""
        with self.lock:
            if self.tasks == tasks:
                self.known, self.passing = {}, []

    def unknown(self, pieces: set[str]) -> list[str]:
        """The pieces to work out now, after forgetting those that came when the table was full."""
        for piece in self.passing:
            self.known.pop(piece, None)
        new = list(pieces.difference(self.known))
        self.passing = new if len(self.known) >= REMEMBERED else []
        return new


class PieceCounts(Remembered):
    """Number of tokens of each piece of text under a byte-level vocabulary."""

    def learn(self, pieces: set[str]) -> None:
        """Count all of `pieces`; afterwards each of them can be looked up."""
        todo = self.unknown(pieces)
        for at in range(0, len(todo), BATCH):
            some = todo[at:at + BATCH]
            split = [PRE_TOKENS.findall(p) for p in some]
            counts = self.rules.encode([t.encode() for t in chain.from_iterable(split)])[1]
            owner = np.repeat(np.arange(len(some)), [len(s) for s in split])
            self.known.update(zip(some, np.bincount(owner, counts, len(some)).astype(int).tolist(), strict=True))


class WordIds(Remembered):
    """Little-endian 32-bit ids of each word under a lower-casing vocabulary with word ends.

    Plain Latin words go through the batched merges, all others through the library.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self.path = path

    @cached_property
    def library(self) -> Tokenizer:
        """Loaded only where a text needs it: it takes 30 MB in every worker."""
        return Tokenizer.from_file(self.path)

    def learn(self, words: set[str]) -> None:
        """Encode all of `words`; afterwards each of them can be looked up."""
        new = self.unknown(words)
        plain = list(filter(PLAIN.fullmatch, new))
        for at in range(0, len(plain), BATCH):
            some = plain[at:at + BATCH]
            symbols = np.frombuffer(("\n".join(some) + "\n").lower().encode(), np.uint8)
            kinds = KIND[symbols]
            starts = np.flatnonzero(np.r_[True, (kinds[1:] != kinds[:-1]) | (kinds[1:] == 2)])
            border = kinds[starts] == 3
            sizes = np.diff(np.r_[starts, len(symbols)])[~border]
            ids, counts = self.rules.encode_flat(symbols[kinds != 3], sizes)
            owner = np.cumsum(border)[~border]
            ends = (4 * np.cumsum(np.bincount(owner, counts, len(some)).astype(int))).tolist()
            data = ids.astype("<u4").tobytes()
            self.known.update((w, data[a:b]) for w, a, b in zip(some, [0, *ends], ends, strict=False))
        if len(plain) == len(new):
            return
        others = [w for w in new if w not in self.known]
        for word, found in zip(others, self.library.encode_batch(others, add_special_tokens=False), strict=True):
            self.known[word] = np.array(found.ids, "<u4").tobytes()


#: Characters of text looked up together, so that new pieces are merged in large batches.
TOGETHER = 1_000_000


def _in_groups(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of about TOGETHER characters."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= TOGETHER:
            yield group
            group, size = [], 0
    yield group


@lru_cache(maxsize=2)
def _piece_counts(path: str) -> PieceCounts:
    return PieceCounts(path)


@lru_cache(maxsize=2)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of tokens (long) of a text under a byte-level BPE vocabulary file (`tokenizers` JSON).

    Counts as the library does without added special tokens: the end-of-text marker
    inside a text is one token.  A null text counts as empty and has 0.
    """
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        table = _piece_counts(vocabulary)
        out = []
        for group in _in_groups(texts):
            parts = [text.split(END_OF_TEXT) for text in group]
            pieces = [list(chain.from_iterable(map(PIECES.findall, p))) for p in parts]
            table.learn(set().union(*pieces))
            out += (sum(map(table.known.__getitem__, own)) + len(p) - 1
                    for own, p in zip(pieces, parts, strict=True))
        return pa.array(out, pa.int64())

    return count(text)


def token_ids(text: Column, vocabulary: str, end: int | None = None) -> Column:
    """Token ids of a text as binary: little-endian unsigned 32-bit numbers.

    `vocabulary` is a `tokenizers` JSON file of a BPE with word ends.  `end` is an id to
    put after every text.  A null text counts as empty.
    """
    last = b"" if end is None else np.array([end], "<u4").tobytes()

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Ids leave group by group: those of a whole batch would take more room than its texts.
        with _word_ids(vocabulary).in_use() as table:
            for group in filter(None, chain.from_iterable(map(_in_groups, batches))):
                words = [WORDS.findall(t) if SEPARATORS.search(t) else t.split() for t in group]
                table.learn(set().union(*words))
                yield pa.array((b"".join(map(table.known.__getitem__, own)) + last for own in words), pa.binary())

    return encode(text)
