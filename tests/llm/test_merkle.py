"""Document proofs against a tree that is built plainly."""

import hashlib

import pytest

from farebox.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, text_found string, tree int, place int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(doc_id, source, lang, n_chars, text):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.mark.parametrize("leaves,block_levels", [(9, 4), (150, 1), (700, 2)])
def test_roots_and_proofs(spark, leaves, block_levels):
    rows = [(i, "web", "en", 3, f"text {i}") for i in range(leaves)]
    rows += [(leaves, None, None, None, None), (leaves + 1, "", "", 0, ""), (leaves + 2, "x", "日本", 1, "é" * 5_000), (3, "web", "de", 3, "same id"), (3, "web", "de", 3, "same id")]
    docs = spark.createDataFrame([(*r, "changed" if r[0] % 5 == 0 else r[4], 1, 2) for r in rows], SCHEMA)
    by_lang = {}
    for r in sorted(rows):
        by_lang.setdefault(r[2], []).append(leaf_of(*r))
    subroots = {k: root_of(v) for k, v in by_lang.items()}
    root = root_of([subroots[k] for k in sorted(subroots, key=lambda k: (k is not None, (k or "").encode()))])
    lang_of = {leaf_of(*r): r[2] for r in rows}

    found = merkle.prove_documents(docs, found={"text": "text_found"}, block_levels=block_levels).collect()
    assert sorted(r.leaf for r in found) == sorted(leaf_of(*r) for r in rows)
    for r in found:
        assert r.root == root and r.subroot == subroots[lang_of[r.leaf]]
        assert merkle.fold(r.leaf, r.proof) == root
        assert r.verified == (r.folded_root == root) == (r.doc_id % 5 != 0)


def test_one_document_is_its_own_root(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x", "x", 1, 2)], SCHEMA)
    [row] = merkle.prove_documents(docs).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof == [] and row.verified
    assert merkle.prove_documents(docs.limit(0)).count() == 0
