"""Benchmark items that leaked into documents, also where they were edited or cut short.

An item is looked for by all its three-word runs. Where one occurs in a document, the
words around it are aligned with the item (Smith-Waterman); a good alignment is a leak.
The benchmark goes to the tasks in blocks of bounded size, one pass over the documents
for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm import words as W
from farebox.llm.frames import id_and_text

SEED_WORDS = 3
# Bytes of benchmark text that are broadcast at a time.
BLOCK_BYTES = 16 << 20
MATCH, MISMATCH, GAP = 2, -1, -1
# Share of the score of an exact copy from which an alignment counts.
MIN_SIMILARITY = 0.5


def align(item: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(share of a full match, start) of the best local alignment of an item that ends before each place of a passage.

    The score of a full match is that of the item against itself.
    """
    width = len(passage)
    steps = np.arange(width + 1) * -GAP
    above, above_from = np.zeros(width + 1, np.int64), np.arange(width + 1)
    best, best_from = above, above_from
    for word in item:
        row, origin = np.zeros(width + 1, np.int64), np.arange(width + 1)
        diagonal = above[:-1] + np.where(passage == word, MATCH, MISMATCH)
        down = above[1:] + GAP
        row[1:] = np.maximum(np.maximum(diagonal, down), 0)
        origin[1:] = np.where(row[1:] == 0, origin[1:], np.where(diagonal >= down, above_from[:-1], above_from[1:]))
        # Gaps along the passage: the best cell to the left, less one gap for each step.
        lifted = row + steps
        reach = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == reach, np.arange(width + 1), 0))
        row, origin = reach - steps, origin[source]
        best, best_from = np.maximum(best, row), np.where(row > best, origin, best_from)
        above, above_from = row, origin
    return best / (MATCH * len(item)), best_from


class _Item:
    """Word hashes of a benchmark item, and how often it has each."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.distinct, self.counts = np.unique(words, return_counts=True)

    def may_match(self, passage: np.ndarray) -> bool:
        """False if the passage has too few of the item's words for any alignment that counts."""
        at = np.minimum(np.searchsorted(self.distinct, passage), len(self.distinct) - 1)
        there = np.bincount(at[self.distinct[at] == passage], minlength=len(self.distinct))
        return np.minimum(there, self.counts).sum() >= MIN_SIMILARITY * len(self.words)

    def copies(self, passage: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """(share of a full match, start, end) of copies in a passage that do not overlap, the best first."""
        spans = [(0, len(passage))]
        while spans:
            low, high = spans.pop()
            if not self.may_match(passage[low:high]):
                continue
            share, origin = align(self.words, passage[low:high])
            taken = np.zeros(high - low, bool)
            ends = np.flatnonzero(share >= MIN_SIMILARITY)
            for end in ends[np.argsort(-share[ends], kind="stable")].tolist():
                start = int(origin[end])
                if not taken[start:end].any():
                    taken[start:end] = True
                    yield float(share[end]), low + start, low + end
            if taken.any():
                # What lies between copies may hold another that was joined to one of them.
                edges = np.flatnonzero(np.diff(np.concatenate([[True], taken, [True]]).astype(np.int8)))
                spans += [(low + a, low + b) for a, b in edges.reshape(-1, 2).tolist()]


def _seed_table(items: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """(hashes of three-word runs, item numbers, places, items' words), sorted by hash."""
    hashed = [W.hash_one(t, W.ALNUM_WORDS, accents=True) for t in items.text]
    grams = [W.gram_hashes(h, SEED_WORDS) for h in hashed]
    seeds = np.concatenate([np.zeros(0, np.uint64), *grams])
    owners = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    places = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])
    order = np.argsort(seeds, kind="stable")
    return seeds[order], owners[order], places[order], hashed


def _windows(items: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(item, start, end) around places where items would begin, overlapping ones of an item joined.

    An alignment that counts has at most as many gaps as its item has words, so it lies inside.
    """
    order = np.lexsort((begins, items))
    items, lows, highs = items[order], (begins - lengths)[order], (begins + 2 * lengths)[order]
    new = np.flatnonzero(np.append(True, (items[1:] != items[:-1]) | (lows[1:] > highs[:-1])))
    last = np.append(new[1:], len(items)) - 1
    yield from zip(items[new].tolist(), lows[new].tolist(), highs[last].tolist())


LEAK_SCHEMA = "doc_id long, item long, similarity double, first_word long, end_word long"


def _find_block(docs: DataFrame, items: pd.DataFrame) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((*_seed_table(items), items.item_id.to_numpy(np.int64)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, item_of, place_of, item_words, names = shared.value
        lengths = np.array([len(w) for w in item_words], np.int64)
        known: dict[int, _Item] = {}
        for batch in batches:
            ids, out = batch.column("doc_id"), []
            for low, _, found in W.word_slices(batch.column("text"), W.ALNUM_WORDS, accents=True):
                # Runs that reach into the next row only widen the search.
                grams = W.gram_hashes(found.hashes, SEED_WORDS)
                hits = np.flatnonzero(W.look_up(keys, np.ones(len(keys), bool), grams, False))
                rows = np.searchsorted(found.offsets, hits, side="right") - 1
                for at in np.split(hits, np.flatnonzero(np.diff(rows)) + 1) if len(hits) else ():
                    row = int(np.searchsorted(found.offsets, at[0], side="right")) - 1
                    begin, end = int(found.offsets[row]), int(found.offsets[row + 1])
                    first = np.searchsorted(keys, grams[at])
                    count = np.searchsorted(keys, grams[at], side="right") - first
                    seeds = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
                    owners = item_of[seeds]
                    for item, start, stop in _windows(owners, np.repeat(at, count) - place_of[seeds], lengths[owners]):
                        if item not in known:
                            known[item] = _Item(item_words[item])
                        start = max(begin, start)
                        for share, a, b in known[item].copies(found.hashes[start:min(end, stop)]):
                            out.append((ids[low + row].as_py(), int(names[item]), share, start + a - begin, start + b - begin))
            columns = list(zip(*out)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             names=["doc_id", "item", "similarity", "first_word", "end_word"])

    return docs.mapInArrow(search, LEAK_SCHEMA)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, end_word) of each copy of a benchmark item in a document.

    A copy has at least half the score of the whole item and three words in a row that are
    unchanged. Words are runs of letters and digits without regard to case. Items of fewer
    than three words, and null texts on either side, match nothing. Repeated rows repeat
    their leaks; clean documents have no row.
    """
    docs = id_and_text(docs)
    items = (benchmark.where("text is not null and item_id is not null")
             .select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct())
    size = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    parts = [_find_block(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).orderBy("item_id", "text").toPandas())
             for b in range(blocks)]
    return reduce(DataFrame.union, parts).withColumnRenamed("item", "item_id")
