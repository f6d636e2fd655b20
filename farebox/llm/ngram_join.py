"""Jaccard self-join of documents on their sets of five-word shingles.

Result and exactness: two documents link when their sets overlap by at least 80 %;
connected documents form a component. No link between different texts is lost:

1. Documents with equal sets are one *class*, so copies never meet as pairs.
2. Similar sets share one of their rarest shingles (prefix filter). Rarity comes from a
   table of counters of fixed size; its hash collisions cost time, never a link.
3. Classes that share a rare shingle are compared by parity bitmaps, whose difference
   can only be smaller than that of the sets. What passes is joined to *families*.
4. Inside a family the sets, in one global order, form a prefix tree. Each set walks it
   once, adds up its overlap along shared paths and leaves subtrees whose remaining
   length cannot reach the threshold. Sets that are connected already are not compared.

Large groups are split in blocks, and every pair of blocks is a unit of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm import words as W
from farebox.llm.components import connect
from farebox.llm.frames import Workspace, id_and_text

SHINGLE_WORDS = 5
# Counters of the rarity table: 2 ** COUNTER_BITS.
COUNTER_BITS = 18
# Classes that are compared in one piece; larger groups are split in blocks of this size.
BLOCK_CLASSES = 2048


def is_link(overlap, size, other):
    """Whether 100 * intersection >= 80 * union."""
    return 180 * overlap >= 80 * (size + other)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each row; a text of fewer than five words is one shingle."""
    for low, high, words in W.word_slices(column, W.SPACED_WORDS):
        grams = W.gram_hashes(words.hashes, SHINGLE_WORDS)
        for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(grams[a:b - SHINGLE_WORDS + 1])
            else:
                yield W.gram_hashes(words.hashes[a:b], max(b - a, 1))


def class_key(shingles: np.ndarray) -> int:
    """64-bit key of a set, equal for equal sets."""
    if not len(shingles):
        return 0
    both = np.bitwise_xor.reduce(W.mix(shingles + np.uint64(1)), keepdims=True) + shingles.sum(dtype=np.uint64, keepdims=True)
    return int(W.mix(both).view(np.int64)[0])


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of shingles fall on them; a power of two of about twice the set's size."""
    bits = max(64, 1 << int(2 * len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(counts & 1, bitorder="little")


class Forest:
    """Disjoint sets of the numbers below ``size``, with the set of every number at hand."""

    def __init__(self, size: int):
        self.label = np.arange(size)
        self.count = size

    def join(self, number: int, others: np.ndarray) -> None:
        labels = np.unique(self.label[np.append(others, number)])
        if len(labels) > 1:
            self.label[np.isin(self.label, labels[1:])] = labels[0]
            self.count -= len(labels) - 1


def similar_bitmaps(sizes: np.ndarray, bitmaps: list[bytes]) -> np.ndarray:
    """Label of each set; sets that may link, or are connected by such, share one."""
    forest = Forest(len(sizes))
    widths = np.array([len(b) for b in bitmaps])
    for width in np.unique(widths):
        # Linked sets differ by a factor of two in width at most; folding a bitmap keeps it a parity.
        at = np.flatnonzero((widths == width) | (widths == 2 * width))
        bits = np.zeros((len(at), width), np.uint8)
        for i, k in enumerate(at):
            own = np.frombuffer(bitmaps[k], np.uint8)
            bits[i] = own if len(own) == width else own[:width] ^ own[width:]
        bits, size = bits.view(np.uint64), sizes[at]
        for i in range(len(at) - 1):
            if forest.count == 1:
                return forest.label
            rest = np.flatnonzero(forest.label[at[i + 1:]] != forest.label[at[i]]) + i + 1
            if len(rest):
                differ = np.bitwise_count(bits[rest] ^ bits[i]).sum(axis=1, dtype=np.int64)
                both = size[rest] + size[i]
                forest.join(at[i], at[rest[is_link((both - differ) / 2, size[rest], size[i])]])
    return forest.label


class PrefixTree:
    """Sets in a path-compressed tree, for finding all that overlap a given one enough."""

    def __init__(self, sets: list[np.ndarray]):
        """``sets`` hold sorted numbers from 0 on."""
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets])
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        shared = [0]
        for a, b in zip(order, order[1:]):
            n = min(len(sets[a]), len(sets[b]))
            differ = np.flatnonzero(sets[a][:n] != sets[b][:n])
            shared.append(int(differ[0]) if len(differ) else n)
        # Nodes are (parent, depth above, depth, leaf); each leaf is a set of its own.
        nodes = [[-1, 0, 0, -1]]
        path = [0]
        for leaf, depth in zip(order, shared):
            last = None
            while nodes[path[-1]][2] > depth:
                last = path.pop()
            if nodes[path[-1]][2] < depth:  # split the edge that is shared in part
                nodes.append([path[-1], nodes[path[-1]][2], depth, -1])
                nodes[last][0], nodes[last][1] = len(nodes) - 1, depth
                path.append(len(nodes) - 1)
            nodes.append([path[-1], depth, len(sets[leaf]), leaf])
            path.append(len(nodes) - 1)
        self.parent, above, below, self.leaf = np.array(nodes).T
        count = len(nodes)
        level, sample = np.zeros(count, np.int64), self.leaf.copy()
        self.least, self.most = np.full(count, 1 << 40), np.zeros(count, np.int64)
        leaves = np.flatnonzero(self.leaf >= 0)
        self.least[leaves] = self.most[leaves] = self.sizes[self.leaf[leaves]]
        children: list[list[int]] = [[] for _ in nodes]
        for i, p in enumerate(self.parent.tolist()):
            if p >= 0:
                children[p].append(i)
        walk = [0]
        for i in walk:
            walk.extend(children[i])
            level[children[i]] = level[i] + 1
        for i in reversed(walk[1:]):
            p = self.parent[i]
            self.least[p], self.most[p] = min(self.least[p], self.least[i]), max(self.most[p], self.most[i])
            sample[p] = sample[i]
        self.depth = below
        self.levels = [np.array([i for i in walk if level[i] == k]) for k in range(1, int(level.max()) + 1)]
        edges = [sets[sample[i]][above[i]:below[i]] for i in range(count)]
        self.lengths = np.array([len(e) for e in edges])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.edges = np.concatenate(edges).astype(np.int64)
        self.universe = int(self.edges.max(initial=0)) + 1

    def matches(self, number: int) -> np.ndarray:
        """Sets that link with set ``number``, itself included."""
        own, size = self.sets[number], self.sizes[number]
        held = np.zeros(self.universe, np.int64)
        held[own] = 1
        passed = np.cumsum(held)
        overlap, alive, found = np.zeros(len(self.parent), np.int64), np.zeros(len(self.parent), bool), []
        alive[0] = True
        for nodes in self.levels:
            nodes = nodes[alive[self.parent[nodes]]]
            if not len(nodes):
                break
            lengths, begins = self.lengths[nodes], self.begins[nodes]
            gains = np.zeros(len(nodes), np.int64)
            full = lengths > 0
            starts = np.cumsum(lengths) - lengths
            at = np.repeat(begins - starts, lengths) + np.arange(lengths.sum())
            if len(at):
                gains[full] = np.add.reduceat(held[self.edges[at]], starts[full])
            overlap[nodes] = overlap[self.parent[nodes]] + gains
            last = np.where(full, self.edges[np.maximum(begins + lengths - 1, 0)], 0)
            left = np.minimum(self.most[nodes] - self.depth[nodes], np.where(full, size - passed[last], size))
            alive[nodes] = is_link(overlap[nodes] + left, size, self.least[nodes])
            ends = nodes[alive[nodes] & (self.leaf[nodes] >= 0)]
            found.append(self.leaf[ends[is_link(overlap[ends], size, self.sizes[self.leaf[ends]])]])
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def linked_sets(sets: list[np.ndarray]) -> np.ndarray:
    """Label of each set; sets connected by links share one."""
    forest = Forest(len(sets))
    if len(sets) > 1:
        _, local = np.unique(np.concatenate(sets), return_inverse=True)
        tree = PrefixTree(np.split(local, np.cumsum([len(s) for s in sets])[:-1]))
        for i in range(len(sets)):
            if forest.count == 1:
                break
            forest.join(i, tree.matches(i))
    return forest.label


def count_shingles(docs: DataFrame) -> np.ndarray:
    """The rarity table: shingles of all documents, counted by the top bits of their hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch.column("text")):
                np.add.at(seen, (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], names=["counter", "n"])

    rows = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(1 << COUNTER_BITS, np.int64)
    table[rows["counter"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return table


def _classes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, class) of every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), class_key(s)) for s in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array([f[i] for f in found], pa.int64()) for i in (0, 1))],
                                             names=["doc_id", "n_shingles", "class"])

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, class long")


def _rare_shingles(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """(shingle, class): of each set as many of its rarest shingles as a linked set must share one of."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within the partition; grows with the partition only
        for batch in batches:
            shingles, classes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for own in shingle_sets(batch.column("text")):
                key = class_key(own)
                if len(own) and key not in seen:
                    seen.add(key)
                    count = len(own) - -(-8 * len(own) // 10) + 1
                    rarity = shared.value[(own >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                    shingles.append(own[np.lexsort((own, rarity))[:count]])
                    classes.append(np.full(count, key))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(shingles).view(np.int64)), pa.array(np.concatenate(classes))],
                                             names=["shingle", "class"])

    return docs.select("text").mapInArrow(pick, "shingle long, class long")


def _with_blocks(members: DataFrame, group: str) -> DataFrame:
    """Members with a ``unit`` of work: their group, or for large groups every pair of blocks they are in."""
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / BLOCK_CLASSES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("class", F.lit(1)), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, F.col("block")), F.greatest(k, F.col("block"))))
    return (members.join(sizes, group).withColumn("block", block).withColumn("pair", F.explode(pairs))
            .withColumn("unit", F.xxhash64(group, "pair")).drop("blocks", "block", "pair"))


def _families(members: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """(class, other) links between classes of a unit that may be similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _units(batches):
            classes, sizes = rows["class"].to_numpy(), rows["n_shingles"].to_numpy()
            yield _links(classes, similar_bitmaps(sizes, rows["bitmap"].to_pylist()))

    rows = members.join(bitmaps, "class").select("unit", "class", "n_shingles", "bitmap")
    return rows.repartition("unit").sortWithinPartitions("unit").mapInArrow(compare, "class long, other long")


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of each unit from batches sorted by unit; a unit may span batches."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        unit = table["unit"].to_numpy()
        borders = np.flatnonzero(np.append(True, unit[1:] != unit[:-1])) if len(unit) else np.zeros(1, np.int64)
        for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
            yield table.slice(a, b - a)
        rest = table.slice(int(borders[-1]))
    if rest is not None and rest.num_rows:
        yield rest


def _links(classes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """A link from each class to the one its label stands for."""
    apart = labels != np.arange(len(labels))
    return pa.RecordBatch.from_arrays([pa.array(classes[apart]), pa.array(classes[labels[apart]])], names=["class", "other"])


def _join_families(sets: DataFrame) -> DataFrame:
    """(class, other) exact links within each unit of (unit, class, text) rows."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _units(batches):
            yield _links(rows["class"].to_numpy(), linked_sets(list(shingle_sets(rows["text"]))))

    return sets.select("unit", "class", "text").repartition("unit").sortWithinPartitions("unit").mapInArrow(join, "class long, other long")


def _bitmaps(texts: DataFrame) -> DataFrame:
    """(class, n_shingles, bitmap) of (class, text) rows."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("class"), pa.array([len(s) for s in sets], pa.int64()), pa.array([parity_bitmap(s).tobytes() for s in sets], pa.binary())],
                names=["class", "n_shingles", "bitmap"])

    return texts.mapInArrow(draw, "class long, n_shingles long, bitmap binary")


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row.

    ``component_id`` is the smallest doc_id reachable by links, itself included. Texts
    that are null or have no word have an empty set and link with nothing. Rows with
    the same text link like any others; an empty table gives an empty result.
    """
    docs = id_and_text(docs)
    work = Workspace(docs.sparkSession, "ngram-join")
    signed = work.keep(_classes(docs), "classes")
    rare = work.keep(_rare_shingles(docs, count_shingles(docs)), "rare")
    shared = rare.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("shingle")
    members = work.keep(rare.join(shared, "shingle").distinct(), "members")
    # Shingles shared by the same classes ask the same question; one of them is enough.
    one = (members.groupBy("shingle").agg(F.count("*").alias("n"), F.sum(F.xxhash64("class").cast("decimal(20,0)")).alias("sum"),
                                          F.bit_xor(F.xxhash64("class", F.lit(7))).alias("xor"))
           .groupBy("n", "sum", "xor").agg(F.min("shingle").alias("shingle")).select("shingle"))
    members = members.join(one, "shingle")
    # One document stands for each class that shares a rare shingle with another.
    chosen = (signed.join(members.select("class").distinct(), "class").where("doc_id is not null")
              .groupBy("class").agg(F.min("doc_id").alias("doc_id")))
    texts = docs.join(chosen, "doc_id").dropDuplicates(["class"]).select("class", "text")
    families = connect(_families(_with_blocks(members, "shingle"), work.keep(_bitmaps(texts), "bitmaps")), work)
    units = _with_blocks(families.withColumnRenamed("node", "class"), "root")
    links = connect(_join_families(units.join(texts, "class")), work)
    grouped = (signed.join(links.withColumnRenamed("node", "class"), "class", "left")
               .withColumn("root", F.coalesce("root", "class")))
    smallest = grouped.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(smallest, "root", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
