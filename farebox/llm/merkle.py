"""A signed summary of a corpus: one root digest, and for every document the proof that leads to it.

Documents are the leaves of one tree for each group (a language, say), ordered by id;
the groups' roots are the leaves of a last tree. A node is the digest of up to ``ARITY``
nodes that follow each other, so one changed byte changes the root.

Proofs are made for blocks of neighbouring leaves. A block builds all nodes below its
own by itself, and the nodes that it lacks, the same for all its leaves, are looked up
once. From these the proof of each leaf is put together where the leaf is.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.frames import Workspace
from farebox.operators.star import sequence_numbers

ARITY = 8
# Levels that a block of leaves spans: 4,096 leaves at most.
BLOCK_LEVELS = 4
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# Stands for a node's own digest in the text of its run of neighbours.
OWN = "*"


def node_digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(leaf: str, proof: list[str]) -> str:
    """Root that a leaf digest leads to. Each step of a proof is a run of digests with the own one marked."""
    return reduce(lambda own, run: node_digest(run.replace(OWN, own)), proof, leaf)


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 of the values, each with its length in bytes before it; ``-`` stands for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parents(level: list[str]) -> list[str]:
    return [node_digest("".join(level[i:i + ARITY])) for i in range(0, len(level), ARITY)]


def _marked(level: list[str], at: int) -> str:
    """The run of a node with its own digest marked."""
    first = at - at % ARITY
    return "".join(level[first:at]) + OWN + "".join(level[at + 1:first + ARITY])


def _block_nodes(leaves: list[str], height: int, whole_tree: bool) -> list[list[str]]:
    """Nodes of a block, level by level. A tree that is one block ends at its root, however low that is."""
    levels = [leaves]
    while len(levels) <= height and not (whole_tree and len(levels[-1]) == 1):
        levels.append(_parents(levels[-1]))
    return levels


def _grow(nodes: DataFrame, widest: int, work: Workspace) -> tuple[DataFrame, list[DataFrame]]:
    """(roots, runs of each level) above (tree, width, place, digest) nodes; ``width`` counts those of a tree."""
    roots, levels = [], []
    while widest > 1:
        run = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda n: n.digest)
        roots.append(nodes.where("width = 1"))
        levels.append(work.keep(nodes.where("width > 1").groupBy("tree", "width", F.expr(f"place div {ARITY}").alias("run")).agg(run.alias("digests")), "runs"))
        nodes = levels[-1].select("tree", F.ceil(F.col("width") / ARITY).alias("width"), F.col("run").alias("place"),
                                  F.sha2(F.array_join("digests", ""), 256).alias("digest"))
        widest = -(-widest // ARITY)
    return reduce(DataFrame.union, roots, nodes), levels


def _missing(tree: Column, place: Column, width: Column, levels: int, first_step: int) -> list[Column]:
    """Coordinates of the runs between a node and its root."""
    out = []
    for level in range(levels):
        at = F.floor(place / ARITY ** level).cast("long")
        out.append(F.when(width > ARITY ** level, F.struct(F.lit(first_step + level).alias("step"), tree.alias("tree"),
                                                           F.floor(at / ARITY).cast("long").alias("run"), (at % ARITY).cast("int").alias("own"))))
    return out


PROOF_SCHEMA = ("doc_id long, leaf string, subroot string, root string, proof array<string>, folded_root string, verified boolean")


def prove_documents(docs: DataFrame, found: dict[str, str] | None = None, columns: tuple[str, ...] = LEAF_COLUMNS,
                    id_col: str = "doc_id", group_col: str = "lang", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof, folded_root, verified) of every row.

    ``columns`` make up a leaf. ``found`` names for some of them the columns that hold the
    values as they were found later, in a copy say: ``folded_root`` is what these lead to
    with the recorded proof, and ``verified`` tells whether that is the root. ``fold`` does
    the same for a single document. A task handles blocks of 8 ** ``block_levels`` leaves.

    Leaves go by id, those without one first; repeated rows are leaves of their own. Rows
    without a group form the first group, the others go by the bytes of its name. An empty
    table gives an empty result.
    """
    spark, work, found, block_leaves = docs.sparkSession, Workspace(docs.sparkSession, "merkle"), found or {}, ARITY ** block_levels
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"), F.col(id_col).cast("long").alias("doc_id"),
                         leaf_digest([F.col(c) for c in columns]).alias("leaf"),
                         (leaf_digest([F.col(found.get(c, c)) for c in columns]) if found else F.lit(None).cast("string")).alias("found"))
    order = ["tree", "doc_id", "leaf", "found"]
    numbered = work.keep(sequence_numbers(work.keep(leaves, "leaves"), order, "place"), "places")
    trees = numbered.groupBy("tree").agg(F.min("place").alias("first"), F.ceil(F.count("*") / block_leaves).alias("width"))
    # One row for each group.
    trees = work.keep(trees.withColumn("tree_place", F.row_number().over(Window.orderBy("tree")) - 1), "trees")
    shape = trees.agg(F.count("*").alias("trees"), F.max("width").alias("widest")).first()
    if not shape["trees"]:
        return spark.createDataFrame([], PROOF_SCHEMA)
    within = F.col("place") - F.col("first")
    placed = numbered.join(trees.select("tree", "first", "width"), "tree").select(
        "tree", F.floor(within / block_leaves).alias("block"), within.alias("place"), "width", "doc_id", "leaf", "found")

    def top_of_block(key: tuple, rows: pa.Table) -> pa.Table:
        rows, whole = rows.sort_by("place"), rows.column("width")[0].as_py() == 1
        top = _block_nodes(rows.column("leaf").to_pylist(), block_levels, whole)[-1][0]
        return pa.table({"tree": [key[0].as_py()], "width": rows.column("width")[:1].combine_chunks(), "place": [key[1].as_py()], "digest": [top]})

    blocks = work.keep(placed.select("tree", "block", "place", "width", "leaf").groupBy("tree", "block")
                       .applyInArrow(top_of_block, "tree string, width long, place long, digest string"), "blocks")
    subroots, levels = _grow(blocks, shape["widest"], work)
    subroots = work.keep(subroots.select("tree", F.col("digest").alias("subroot")).join(trees.select("tree", "tree_place"), "tree"), "subroots")
    last, top_levels = _grow(subroots.select(F.lit(OWN).alias("tree"), F.lit(shape["trees"]).alias("width"), F.col("tree_place").cast("long").alias("place"),
                                             F.col("subroot").alias("digest")), shape["trees"], work)
    root = last.first()["digest"]

    wanted = blocks.join(subroots, "tree").select("tree", F.col("place").alias("block"), "width", "subroot", F.explode_outer(F.array_compact(F.array(
        F.lit(None).cast("struct<step:int,tree:string,run:bigint,own:int>"),
        *_missing(F.col("tree"), F.col("place"), F.col("width"), len(levels), 0),
        *_missing(F.lit(OWN), F.col("tree_place"), F.lit(shape["trees"]), len(top_levels), len(levels))))).alias("lacks"))
    runs = [r.select(F.lit(step).alias("step"), F.col("tree").alias("of"), "run", "digests") for step, r in enumerate(levels + top_levels)]
    marked = F.array_join(F.concat(F.slice("digests", F.lit(1), F.col("lacks.own")), F.array(F.lit(OWN)), F.slice("digests", F.col("lacks.own") + 2, F.lit(ARITY))), "")
    if runs:
        store = reduce(DataFrame.union, runs)
        wanted = wanted.join(store, (F.col("lacks.step") == store["step"]) & (F.col("lacks.tree") == store["of"]) & (F.col("lacks.run") == store["run"]), "left")
        step = F.when(F.col("lacks").isNotNull(), F.struct(F.col("lacks.step").alias("step"), marked.alias("run")))
    else:
        step = F.lit(None).cast("struct<step:int,run:string>")
    above = wanted.groupBy("tree", "block").agg(F.first("width").alias("width"), F.first("subroot").alias("subroot"),
                                                F.transform(F.array_sort(F.collect_list(step)), lambda s: s.run).alias("above"))

    def expand(rows: pa.Table, known: pa.Table) -> pa.Table:
        rows, known = rows.sort_by("place"), known.to_pylist()[0]
        leaf, later = rows.column("leaf").to_pylist(), rows.column("found").to_pylist()
        levels = _block_nodes(leaf, block_levels, known["width"] == 1)
        # From the top down, so that neighbours share what lies above them.
        proofs = [known["above"]]
        for level in reversed(levels[:-1]):
            proofs = [[_marked(level, at)] + proofs[at // ARITY] for at in range(len(level))]
        same = fold(levels[-1][0], known["above"])
        folded = [same if f is None or f == l else fold(f, p) for l, f, p in zip(leaf, later, proofs)]
        count = len(leaf)
        return pa.table([rows.column("doc_id"), rows.column("leaf"), pa.array([known["subroot"]] * count), pa.array([root] * count),
                         pa.array(proofs, pa.list_(pa.string())), pa.array(folded), pa.array([f == root for f in folded])],
                        names=["doc_id", "leaf", "subroot", "root", "proof", "folded_root", "verified"])

    return (placed.select("tree", "block", "place", "doc_id", "leaf", "found").groupBy("tree", "block")
            .cogroup(above.groupBy("tree", "block")).applyInArrow(expand, PROOF_SCHEMA))
