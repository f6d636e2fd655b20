"""Licence notices found through their rarest words.

Every template is a run of words with a key phrase that must be there. The words
of all templates are counted over the corpus. Those of highest inverse document
frequency are the postings of an index: each names the templates it occurs in, and where.
A hit fixes where a template would start, and the words around are compared at their
relative places. So many words of a template are in the index that a notice without any
of them could not agree well enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm import words as W
from farebox.llm.frames import id_and_text


class Template(NamedTuple):
    """A notice; ``key`` is the part that must stand word for word. Base phrases are all key."""

    label: str
    text: str
    key: str
    base: bool = False


BASE_PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
TEMPLATES = (
    *(Template(label, phrase, phrase, True) for label, phrase in BASE_PHRASES.items()),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge to any person"),
    Template("apache-2", "licensed under the apache license version 2 0 the license", "apache license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Template("gpl", "under the terms of the gnu general public license as published by the free software foundation", "gnu general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("cc-by-nc", "licensed under a creative commons attribution noncommercial", "attribution noncommercial"),
)
# Share of a template's weight that must agree.
AGREEMENT = 0.8


def document_frequencies(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> dict[str, float]:
    """Inverse document frequency over the corpus of every word of the templates."""
    words = sorted({w for t in templates for w in t.text.split()})
    keys = np.array([W.hash_one(w, W.ALNUM_WORDS)[0] for w in words])
    order = np.argsort(keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(len(words), np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for low, high, found in W.word_slices(batch.column("text"), W.ALNUM_WORDS):
                number = W.look_up(keys[order], order, found.hashes, -1).astype(np.int64)
                at = np.flatnonzero(number >= 0)
                owner = np.searchsorted(found.offsets, at, side="right") - 1
                seen += np.bincount(np.unique(owner * len(words) + number[at]) % len(words), minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(words)), pa.int32()), pa.array(np.append(rows, seen))],
                                         names=["word", "documents"])

    counted = {r.word: r.n for r in id_and_text(docs).select("text").mapInArrow(count, "word int, documents long")
               .groupBy("word").agg(F.sum("documents").alias("n")).collect()}
    return {w: math.log((counted.get(-1, 0) + 1) / (counted.get(i, 0) + 1)) + 1e-3 for i, w in enumerate(words)}


def lookup_places(weights: np.ndarray) -> np.ndarray:
    """Places of a template's rarest words, together too heavy to be missing from a notice (``weights`` add up to 1)."""
    order = np.argsort(-weights, kind="stable")
    return order[:1 + int(np.searchsorted(np.cumsum(weights[order]), 1 - AGREEMENT + 1e-9))]


class _Finder:
    """Templates with their word hashes and weights, and the index of their rarest words."""

    def __init__(self, templates: tuple[Template, ...], rarity: dict[str, float]):
        words = sorted(rarity)
        keys = np.array([W.hash_one(w, W.ALNUM_WORDS)[0] for w in words])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        number = {w: i for i, w in enumerate(words)}
        self.templates, postings = [], []
        for t in templates:
            run, key = t.text.split(), t.key.split()
            begin = next(i for i in range(len(run)) if run[i:i + len(key)] == key)
            ids, weights = np.array([number[w] for w in run]), np.array([rarity[w] for w in run])
            weights /= weights.sum()
            # All words of a base phrase must be there, so one is enough to find it.
            places = lookup_places(weights)[:1 if t.base else None]
            postings += [(ids[p], len(self.templates), p) for p in places]
            self.templates.append((t, ids, weights, slice(begin, begin + len(key))))
        self.posting_words, self.posting_templates, self.posting_places = np.array(sorted(postings)).T

    def find(self, found: W.Words) -> Iterator[tuple[Template, np.ndarray, np.ndarray, np.ndarray]]:
        """(template, rows, first words within the row, agreement) for a slice of documents."""
        number = W.look_up(self.keys, self.order, found.hashes, -1).astype(np.int64)
        known = np.flatnonzero(number >= 0)
        first = np.searchsorted(self.posting_words, number[known])
        count = np.searchsorted(self.posting_words, number[known], side="right") - first
        posting = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        hits = np.repeat(known, count)
        which, starts, rows = self.posting_templates[posting], hits - self.posting_places[posting], np.searchsorted(found.offsets, hits, side="right") - 1
        lengths = np.array([len(ids) for _, ids, *_ in self.templates])[which]
        inside = (starts >= found.offsets[rows]) & (starts + lengths <= found.offsets[rows + 1])
        places = np.unique(np.stack([which[inside], starts[inside], rows[inside]]), axis=1)
        for at in np.unique(places[0]):
            template, ids, weights, key = self.templates[at]
            starts, rows = places[1:, places[0] == at]
            same = number[starts[:, None] + np.arange(len(ids))] == ids
            agreement = same @ weights
            good = same[:, key].all(axis=1) & (same.all(axis=1) if template.base else agreement >= AGREEMENT)
            yield template, rows[good], starts[good] - found.offsets[rows[good]], np.minimum(agreement[good], 1.0)


SCAN_SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
               "base_labels string, labels string, score double")


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Licence notices of every row.

    ``n_base`` counts the places of all base phrases, ``first_word`` and ``last_word``
    are the smallest and largest word they start at (from 0; null without any). Labels
    are distinct, sorted and joined by commas. ``score`` is the best agreement with a
    template, 0 without any. A null text counts as empty; repeated rows stay repeated, and an
    empty table gives an empty result. Long texts are scanned whole.
    """
    rarity = document_frequencies(docs, templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _Finder(templates, rarity)
        for batch in batches:
            size = batch.num_rows
            words, score = np.zeros(size, np.int64), np.zeros(size)
            base: dict[int, list[tuple[int, str]]] = {}
            labels: dict[int, set[str]] = {}
            for low, high, found in W.word_slices(batch.column("text"), W.ALNUM_WORDS):
                words[low:high] = np.diff(found.offsets)
                for template, rows, starts, agreement in finder.find(found):
                    for row, start, value in zip((rows + low).tolist(), starts.tolist(), agreement.tolist()):
                        labels.setdefault(row, set()).add(template.label)
                        score[row] = max(score[row], value)
                        if template.base:
                            base.setdefault(row, []).append((start, template.label))
            places = [base.get(i, []) for i in range(size)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(words), pa.array([len(p) for p in places], pa.int64()),
                pa.array([min(p)[0] if p else None for p in places], pa.int64()),
                pa.array([max(p)[0] if p else None for p in places], pa.int64()),
                pa.array([",".join(sorted({x for _, x in p})) for p in places], pa.string()),
                pa.array([",".join(sorted(labels.get(i, ()))) for i in range(size)], pa.string()), pa.array(score),
            ], names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return id_and_text(docs).mapInArrow(scan, SCAN_SCHEMA)
