"""All stages over a small corpus that is made up, insults and benchmark items included."""

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, path = random.Random(1), tmp_path_factory.mktemp("corpus")
    text = lambda n: " ".join(f"w{rng.randrange(5_000)}" for _ in range(n))
    clean, item, passage = [text(90) for _ in range(500)], text(40), text(70)
    docs = [(i, t) for i, t in enumerate(clean)] + [(i, f"{text(60)} grumbol grumbol snarfit") for i in range(500, 620)]
    docs += [(700, clean[0]), (701, clean[0] + " more"), (702, clean[1]), (702, clean[1]), (None, clean[1]), (None, "alone without an id")]
    docs += [(800, f"{text(50)} {item} {text(9)}"), (801, f"{text(50)} {passage}"), (802, f"{passage} {text(50)}"), (803, None), (804, "")]
    tables = {"documents": spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": spark.createDataFrame([(i, int(i >= 500)) for i in range(620)], "doc_id long, toxic int"),
              "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path), passage


def test_every_stage_takes_effect(spark, folder):
    path, passage = folder
    docs, kept = spark.read.parquet(f"{path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, path).cache()
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        assert name == "encoding" or docs.columns == columns
        if name == "shared_passages":
            texts = {r.doc_id: r.text for r in docs.collect()}
            assert passage in texts[801] and passage not in texts[802]
    assert not set(kept["toxicity"]) & set(range(500, 620)) and len(kept["toxicity"]) == 511
    near = kept["near_duplicates"]
    assert sorted(i for i in near if i is not None and i < 700) == list(range(500)) and not {700, 701, 702} & set(near)
    assert near.count(None) == 1 and len(near) == len(set(near))
    assert set(kept["near_duplicates"]) - set(kept["benchmark_leaks"]) == {800}
    assert sorted(kept["encoding"], key=str) == sorted(kept["benchmark_leaks"], key=str)


def test_an_empty_table_passes_through(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder[0])
    assert docs.count() == 0
