"""Byte-pair merging of many words at once, on flat numpy arrays.

A word is a run of symbols in one long array (a ragged array: symbols plus the
start of each word).  One step finds the lowest-ranked mergeable pair of every
word and merges all its occurrences, in all words at the same time; words with
no pair left drop out.  Merging every occurrence of the lowest pair is the same
as merging one after the other, because a merge only creates pairs of higher
rank than its own.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np

NO_PAIR = np.iinfo(np.int32).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte value in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class RaggedBpe:
    """Merge rules of one vocabulary file, applied to batches of words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        letters = byte_letters()
        self.first = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + suffix] for c in letters], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.rank_of_key = np.append(order, NO_PAIR).astype(np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbours; NO_PAIR where no rule merges it."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.rank_of_key[at], NO_PAIR)

    def encode(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after the other, and the number of ids of each word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        return self.encode_flat(np.frombuffer(b"".join(words), np.uint8), sizes)

    def encode_flat(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As `encode`, for words given as one array of bytes and the size of each word."""
        counts = np.zeros(len(sizes), np.int64)
        ends = np.cumsum(sizes)
        full = sizes > 0
        ids = self.first[symbols]
        ids[ends[full] - 1] = self.last[symbols[ends[full] - 1]]
        word = np.repeat(np.arange(len(sizes)), sizes)
        out_ids, out_word = [], []
        rank = np.full(len(ids), NO_PAIR, np.int32)
        if len(ids) > 1:
            inside = np.flatnonzero(word[1:] == word[:-1])
            rank[inside] = self.ranks(ids[inside], ids[inside + 1])
        while len(ids):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[starts, len(ids)])
            lowest = np.minimum.reduceat(rank, starts)
            open_words = lowest != NO_PAIR
            if not open_words.all():
                keep = np.repeat(open_words, lengths)
                out_ids.append(ids[~keep])
                out_word.append(word[~keep])
                ids, word, rank = ids[keep], word[keep], rank[keep]
                lowest, lengths = lowest[open_words], lengths[open_words]
                if not len(ids):
                    break
            hits = np.flatnonzero(rank == np.repeat(lowest, lengths))
            hits = _without_overlaps(hits)
            ids[hits] = self.merged[rank[hits]]
            keep = np.ones(len(ids), bool)
            keep[hits + 1] = False
            new_at = np.cumsum(keep)[hits] - 1
            ids, word, rank = ids[keep], word[keep], rank[keep]
            changed = np.r_[new_at, new_at[new_at > 0] - 1]
            rank[changed] = NO_PAIR
            changed = changed[changed + 1 < len(ids)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self.ranks(ids[changed], ids[changed + 1])
        if not out_ids:
            return np.zeros(0, np.int32), counts
        ids, word = np.concatenate(out_ids), np.concatenate(out_word)
        counts += np.bincount(word, minlength=len(sizes))
        return ids[np.argsort(word, kind="stable")], counts


def _without_overlaps(hits: np.ndarray) -> np.ndarray:
    """Every other hit of a run of adjacent ones, as in `aaa`, from the left."""
    if len(hits) < 2 or not (np.diff(hits) == 1).any():
        return hits
    new_run = np.r_[True, np.diff(hits) != 1]
    first = np.maximum.accumulate(np.where(new_run, hits, 0))
    return hits[(hits - first) % 2 == 0]
