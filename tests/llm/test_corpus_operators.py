"""Corpus operators against brute-force versions and exact round trips, on small rows made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farebox.llm import (
    decontamination, licenses, ngram_join, pieces, quality, sharding, substring_dedup, token_counts, toxicity, url_rules,
)

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR holds no tokenizers")
SCHEMA = "doc_id long, text string, lang string, size int, item int"
ODD_TEXTS = [None, "", " ", "one", "a b\n\tc", "é 日本 😀", "x" * 20_000, "word " * 3_000]


def frame(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", 1, 2) for i, t in enumerate(texts)], SCHEMA)


def sentence(rng, words, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@needs_model
def test_encoding_equals_the_library_and_decodes_to_the_text():
    import sentencepiece

    library, codec, rng = sentencepiece.SentencePieceProcessor(model_file=MODEL), pieces.PieceCodec(pieces.read_model(MODEL)), random.Random(1)
    for _ in range(3_000):
        text = "".join(rng.choices("   aeinrstABCxyz019.,\n\t▁é日\x00😀ß#=", k=rng.randrange(40)))
        ids = codec.encode(text, end=True)
        assert ids == library.encode(text, add_eos=True)
        assert codec.decode(ids) == library.decode(ids)


@needs_model
@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_spliced_counts_equal_whole_encodings(name):
    with open(os.path.join(os.path.dirname(MODEL), name), "rb") as f:
        encoder = token_counts._encoder_of(name, f.read())
    rng = random.Random(2)
    texts = [sentence(rng, 2_000), "a" * 5_000, " " * 5_000, "日本語" * 2_000, "ab  " * 2_000]
    assert [token_counts.count_long(encoder, t, 300, 16) for t in texts] == encoder.counts(texts)


def test_maximal_segments_match_their_definition():
    def slow(scores, shift=0):
        best = max(((sum(scores[a:b]), -a, -b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        a, b = -best[1], -best[2]
        return slow(scores[:a], shift) + [(a + shift, b + shift)] + slow(scores[b:], shift + b)

    rng = np.random.default_rng(3)
    for _ in range(500):
        scores = rng.normal(-0.2, 1, rng.integers(0, 12))
        assert [s[:2] for s in toxicity.maximal_segments(scores)] == slow(list(scores))


def test_logistic_fit_of_nearly_separable_classes():
    x = np.concatenate([np.zeros(5_000), np.full(600, 4.0), [4.0, 0.0]])
    slope, offset = toxicity.logistic_fit(x, np.concatenate([np.zeros(5_000), np.ones(600), [0.0, 1.0]]))
    assert offset < 0 < slope * 4 + offset


def test_toxicity_learns_from_labels_and_keeps_odd_rows(spark):
    rng = random.Random(4)
    texts = [sentence(rng, 60) + (" grumbol" if i % 5 == 0 else "") for i in range(1_000)]  # made-up insult
    docs = frame(spark, texts + ODD_TEXTS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1_000)] + [(None, 1), (1, None)], "doc_id long, toxic int")
    fit = toxicity.fit(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, *fit).collect()}
    assert len(scores) == len(texts) + len(ODD_TEXTS)
    assert np.mean([(scores[i] >= 0.5) == (i % 5 == 0) for i in range(1_000)]) > 0.99
    assert toxicity.score_documents(docs.limit(0), *fit).count() == 0


def test_similar_documents_match_brute_force(spark):
    rng = random.Random(5)
    base = [sentence(rng, n) for n in (8, 40, 120)]
    texts = list(ODD_TEXTS) + base * 2 + ["w1 w2", "W1  w2"]
    for _ in range(80):
        words = rng.choice(base).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"n{rng.randrange(10_000)}"
        texts.append(" ".join(words))

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(frame(spark, texts)).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert ngram_join.similar_documents(frame(spark, texts).limit(0)).count() == 0


def test_license_places(spark):
    texts = ODD_TEXTS + ["Under the MIT License. under the mit license", "CC-BY-NC and Apache License, Version 2.0"]
    rows = {r.doc_id: r for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    one, two = rows[len(texts) - 2], rows[len(texts) - 1]
    assert (one.n_base, one.first_word, one.last_word, one.base_labels) == (2, 0, 4, "mit")
    assert (two.n_base, two.first_word, two.last_word, two.base_labels) == (2, 0, 4, "apache-2,cc-by-nc")
    assert all(rows[i].n_base == 0 and rows[i].first_word is None for i in range(len(ODD_TEXTS)))


def test_license_look_up_word_at_the_end_of_the_last_document(spark):
    template = licenses.Template("made-up", "alpha beta gamma delta", "beta gamma")
    # "delta" is the rarest word, "gamma" the second rarest.
    texts = ["alpha beta gamma delta"] + ["alpha beta"] * 8 + ["alpha beta gamma"]
    rows = {r.doc_id: r.labels for r in licenses.scan_licenses(frame(spark, texts).coalesce(1), (template,)).collect()}
    assert rows == {i: "made-up" if i == 0 else "" for i in range(len(texts))}


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(6)
    texts = [sentence(rng, rng.randrange(1, 80)) for _ in range(600)] + ["copy of a text"] * 40 + [None, ""]
    rows = sharding.shard_documents(frame(spark, texts), shards=4).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r["size"]
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values())
    assert len({r.shard for r in rows if texts[r.doc_id] == "copy of a text"}) == 1
    for shard in sizes:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(7)
    items = [sentence(rng, 30, 5_000) for _ in range(5)]
    edited = items[1].split()
    edited[10] = "other"
    docs = frame(spark, ODD_TEXTS + [sentence(rng, 50) + " " + items[0].upper(), sentence(rng, 20) + " " + " ".join(edited), sentence(rng, 300)])
    benchmark = spark.createDataFrame([*enumerate(items), (None, "x"), (9, None), (10, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(len(ODD_TEXTS), 0), (len(ODD_TEXTS) + 1, 1)}
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_a_large_group_of_copies_leaves_no_shard_empty(spark):
    rng = random.Random(13)
    texts = [sentence(rng, 40) for _ in range(800)]
    copies = sum(map(len, texts)) // 2 // 100
    sizes = Counter()
    for r in sharding.shard_documents(frame(spark, texts + ["c" * 99] * copies), shards=8).collect():
        sizes[r.shard] += r["size"]
    largest, *others = sorted(sizes.values(), reverse=True)
    assert len(sizes) == 8 and largest == 100 * copies and max(others) - min(others) < 0.02 * sum(others)


def test_half_quoted_and_heavily_edited_benchmark_items_are_found(spark):
    rng = random.Random(11)
    items = [" ".join(f"i{i}w{j}" for j in range(59)) for i in range(3)]
    quoted = " ".join(items[0].split()[:35])
    edited = " ".join("other" if j % 6 == 5 else w for j, w in enumerate(items[1].split()))
    short = " ".join(items[2].split()[:29])
    around = [sentence(rng, 40) for _ in range(2)]
    docs = frame(spark, [f"{around[0]} {t} {around[1]}" for t in (quoted, edited, short, f"{quoted} {quoted}")])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.first_word, r.end_word) for r in decontamination.find_leaks(docs, benchmark).collect())
    assert found == [(0, 0, 40, 75), (1, 1, 40, 99), (3, 0, 40, 75), (3, 0, 75, 110)]


def test_url_rules_match_a_plain_search(spark):
    urls = [None, "", "no scheme", "http://", "http://a.example.com/en/1", "https://www.EXAMPLE.com/en/2?q#f", "http://x.net/es/", "http://example.org",
            "http://com/", "http://b.www.example.com/en/", "http://example.com?/en/", "http://net/fr/x"]
    pages = spark.createDataFrame([*enumerate(urls), (0, None)], "page_id long, url string")
    got = {r.page_id: r.rule for r in url_rules.judge_urls(pages).collect()}
    assert [got[i] for i in range(len(urls))] == [
        None, None, None, None, "example.com/en/", "www.example.com/en/", "net/es/", None, "com/", "www.example.com/en/", None, "net/fr/"]


def test_repeated_words_and_lines(spark):
    texts = ODD_TEXTS + ["a b c d e f a b c d e", "l 1\nl 1\n\n \nl 2", "r r r r r r r"]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, 1) for i in range(5)], "doc_id long, quality int")
    for r in quality.judge_quality(docs, labels).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        many = Counter(grams)
        assert r.n_words == len(words)
        assert r.n_repeat_words == len({i + k for i, g in enumerate(grams) if many[g] > 1 for k in range(5)})
        assert r.n_dup_lines == (1 if r.doc_id == len(ODD_TEXTS) + 1 else 0)


def test_shared_passages_are_cut_from_later_documents(spark):
    rng = random.Random(8)
    passage = sentence(rng, 60, 5_000)
    own = [sentence(rng, 80, 100_000) for _ in range(3)]
    texts = ODD_TEXTS + [f"{own[0]} {passage} {own[1]}", f"short start {passage} {own[2]}", sentence(rng, 200, 100_000)]
    docs, first = frame(spark, texts), len(ODD_TEXTS)
    assert {(r.doc_id, r.first_doc_id) for r in substring_dedup.repeated_passages(docs).collect()} == {(first + 1, first)}
    kept = {r.doc_id: r.text for r in substring_dedup.drop_repeated_passages(docs).collect()}
    assert kept[first] == texts[first] and len(kept) == len(texts)
    assert own[2] in kept[first + 1] and passage not in kept[first + 1]


def test_every_shared_passage_of_over_fifty_words_is_found_at_its_full_length(spark):
    rng, texts, expected = random.Random(12), [], set()
    for k in range(60):
        # One-letter words make the shortest passages.
        letters = [rng.choice("abcdefghijklmnopqrstuvwxyz") if k % 2 else f"w{rng.randrange(10_000)}" for _ in range(50 + k % 3)]
        passage = " ".join(letters)
        for side in "xy":
            before = f"{side}{k} " * rng.randrange(1, 40)
            texts.append(f"{before}{passage} {side}{k}")
        if len(letters) > 50:
            expected.add((len(texts) - 1, len(texts) - 2, len(before), len(before) + len(passage), len(letters)))
    assert {tuple(r) for r in substring_dedup.repeated_passages(frame(spark, texts)).collect()} == expected


def test_junk_of_unseen_words_is_unlike_trusted_text(spark):
    rng = random.Random(14)
    good = [sentence(rng, 60, 40) for _ in range(1_000)]
    junk = [" ".join(f"x{rng.randrange(10**9)}###" for _ in range(60)) for _ in range(300)]  # made-up junk
    labels = spark.createDataFrame([(i, 1) for i in range(800)], "doc_id long, quality int")
    rows = quality.judge_quality(frame(spark, good + junk), labels).collect()
    assert not any(r.base_failed or r.kept for r in rows if r.doc_id >= len(good))
    assert sum(r.kept for r in rows if r.doc_id < len(good)) > 0.95 * len(good)


def test_every_trusted_document_counts(spark):
    labels = spark.range(50_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    assert quality.trusted_ids(labels.union(labels)).count() == 50_000


def test_likeness_limit_is_a_low_quantile_of_each_length_band(spark):
    lengths = np.repeat(np.arange(8) * 100 + 10, 401)
    likeness = np.tile(np.arange(401) / 400, 8) + lengths
    trusted = spark.createDataFrame(pd.DataFrame({"n_words": lengths, "likeness": likeness}))
    asked = spark.createDataFrame([(1,), (10,), (90,), (410,), (9_000,)], "n_words long")
    limits = [r[0] for r in asked.select(quality.likeness_limit(trusted)).collect()]
    assert limits == pytest.approx([10.005, 10.005, 10.005, 410.005, 710.005])
