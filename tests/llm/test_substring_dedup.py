"""Shared passages against a comparison of all runs of 51 words (texts are made up)."""

import random
import re

import pytest

from farebox.llm.substring_dedup import PASSAGE_WORDS, repeated_passages


def brute_force(rows):
    """(doc_id, start, end, n_words) of joined runs that a document with a smaller id has."""
    earlier, out = set(), []
    for doc_id, text in sorted(rows):
        words = [(m.group(), m.start(), m.end()) for m in re.finditer(rb"[^\x20\x09-\x0D]+", (text or "").encode())]
        runs = [tuple(w[0] for w in words[i:i + PASSAGE_WORDS]) for i in range(len(words) - PASSAGE_WORDS + 1)]
        spans = []
        for i in (i for i, run in enumerate(runs) if run in earlier):
            if spans and i <= spans[-1][1]:
                spans[-1][1] = i + PASSAGE_WORDS
            else:
                spans.append([i, i + PASSAGE_WORDS])
        out += [(doc_id, words[a][1], words[b - 1][2], b - a) for a, b in spans]
        earlier |= set(runs)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_equal_to_brute_force(spark, seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "é", "I", f"w{rng.randrange(300)}", f"x{rng.randrange(10**6)}"])
    fresh = lambda n: [word() for _ in range(n)]
    shared, texts = [fresh(n) for n in (50, 51, 52, 60, 75, 120, 400)], []
    for _ in range(150):
        parts = fresh(rng.randrange(60))
        for _ in range(rng.randrange(4)):
            source = rng.choice(shared)
            low = rng.choice([0, 0, rng.randrange(len(source))])
            parts += source[low:rng.choice([len(source), low + rng.randrange(30, 90)])] + fresh(rng.choice([0, 1, 5, 40]))
        if texts and rng.random() < 0.3:
            parts = list(rng.choice(texts))
            for _ in range(rng.randrange(3)):
                parts.insert(rng.randrange(len(parts) + 1), "new")
        texts.append(parts)
    rows = [(i, rng.choice([" ", "  ", "\n"]).join(t)) for i, t in enumerate(texts)] + [(900, None), (901, ""), (902, "same word " * 3_000), (903, "same word " * 200)]
    docs = spark.createDataFrame([(i, t, 1, 2, 3) for i, t in rows], "doc_id long, text string, size int, first int, at int")
    found = [(r.doc_id, r.start, r.end, r.n_words) for r in repeated_passages(docs).collect()]
    assert sorted(found) == sorted(brute_force(rows))


def test_no_rows(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
