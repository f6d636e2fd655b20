"""Passages of over 50 words that documents share.

Texts are cut into chunks by their content: a gear hash rolls over the words, and a cut
lies wherever it is lowest among the ``CUT_WORDS`` words around. Words inserted elsewhere
move no cut, and every passage of ``PASSAGE_WORDS`` words that two documents share holds
a whole chunk of both. So only chunks are compared over all documents, by digest.

A shared chunk is then extended to both sides. Where the words around it, as far as a
passage with this chunk can reach, are those of an earlier document too, all of them
repeat. Only where the surroundings of a shared chunk differ, near the ends of passages,
are the single runs of ``PASSAGE_WORDS`` words compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm import words as W
from farebox.llm.frames import Workspace, attach_groups, id_and_text

# Shortest passage that counts.
PASSAGE_WORDS = 51
# Words that the gear hash depends on; it moves by a byte for each.
GEAR_WORDS = 8
# Between GEAR_WORDS - 1 words and the end of a passage there are two whole windows of this many.
CUT_WORDS = (PASSAGE_WORDS - GEAR_WORDS + 1) // 2


def _exact_words(column: pa.Array) -> Iterator[tuple[int, int, W.Words]]:
    """(first row, end row, words) of slices of a text column, words differing in case being different."""
    data, offsets = W.text_buffer(column)
    for low, high in W.row_slices(offsets):
        raw = data[offsets[low]:offsets[high]]
        found = W.hash_words(raw, offsets[low:high + 1] - offsets[low], W.SPACED_WORDS)
        yield low, high, found._replace(hashes=W.hash_ranges(raw, found.starts, found.ends))


def gear_hashes(hashes: np.ndarray) -> np.ndarray:
    """Hash of each word and the ``GEAR_WORDS`` - 1 before it: every step shifts it and adds a word."""
    rolled = hashes.copy()
    for back in range(1, GEAR_WORDS):
        rolled[back:] += hashes[:-back] << np.uint64(8 * back)
    return W.mix(rolled)


def cut_places(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words after which a text is cut: the lowest gear hash of each ``CUT_WORDS`` in a row, the last of equal ones."""
    if len(hashes) < CUT_WORDS:
        return np.zeros(0, np.int64)
    low_half = np.uint64(0xFFFFFFFF)
    least = (gear_hashes(hashes) & ~low_half) | (low_half - np.arange(len(hashes), dtype=np.uint64))
    width = 1
    while 2 * width <= CUT_WORDS:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = CUT_WORDS - width
    least = np.minimum(least[:len(least) - rest], least[rest:])
    # Windows within one text whose gear hashes are whole.
    at, lengths = np.arange(len(least)), np.diff(offsets)
    begin, end = (np.repeat(x, lengths)[:len(least)] for x in (offsets[:-1], offsets[1:]))
    inside = (at >= begin + GEAR_WORDS - 1) & (at + CUT_WORDS <= end)
    return np.unique(low_half - (least[inside] & low_half)).astype(np.int64)


CHUNK_SCHEMA = "chunk long, around long, doc_id long, at int, reach byte, n_words byte, start int, end int"


def chunk_documents(docs: DataFrame) -> DataFrame:
    """Chunks of (doc_id, text) rows and their surroundings.

    ``chunk`` is the digest of a chunk with the words that the cut before it depends on.
    ``around`` is that of all passages of ``PASSAGE_WORDS`` words with the chunk: they
    start at word ``at`` to ``at`` + ``reach`` and cover ``n_words`` words, from byte
    ``start`` to ``end``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for low, _, found in _exact_words(batch.column("text")):
                cuts = cut_places(found.hashes, found.offsets)
                rows = np.searchsorted(found.offsets, cuts, side="right") - 1
                same = rows[1:] == rows[:-1]
                rows, lead, last = rows[1:][same], cuts[:-1][same] - GEAR_WORDS + 1, cuts[1:][same]
                begin = np.maximum(found.offsets[rows], last - PASSAGE_WORDS + 1)
                end = np.minimum(found.offsets[rows + 1], lead + PASSAGE_WORDS)
                around = W.mix(W.run_hashes(found.hashes, begin, end) + (lead - begin).astype(np.uint64))
                shift = found.row_starts[rows]
                columns = [pa.array(W.run_hashes(found.hashes, lead, last + 1).view(np.int64)), pa.array(around.view(np.int64)), pa.array(ids[low + rows]),
                           pa.array((begin - found.offsets[rows]).astype(np.int32)), pa.array((lead - begin).astype(np.int8)), pa.array((end - begin).astype(np.int8)),
                           *(pa.array(x.astype(np.int32)) for x in (found.starts[begin] - shift, found.ends[end - 1] - shift))]
                yield pa.RecordBatch.from_arrays(columns, names=["chunk", "around", "doc_id", "at", "reach", "n_words", "start", "end"])

    return docs.where("doc_id is not null and text is not null").mapInArrow(cut, CHUNK_SCHEMA)


def _runs_near(docs: DataFrame, places: DataFrame) -> DataFrame:
    """(digest, doc_id, at, start, end) of the runs of ``PASSAGE_WORDS`` words that start within the places of their document."""
    listed = places.groupBy("doc_id").agg(F.collect_list("at").alias("at"), F.collect_list("reach").alias("reach"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            counts = batch.column("at").value_lengths().to_numpy(zero_copy_only=False)
            at, reach = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("at", "reach"))
            first = np.append(0, np.cumsum(counts))
            for low, high, found in _exact_words(batch.column("text")):
                row, own = np.repeat(np.arange(high - low), counts[low:high]), slice(first[low], first[high])
                # Rows with the same id may differ in length.
                begin = np.minimum(found.offsets[row] + at[own], found.offsets[row + 1])
                end = np.minimum(begin + reach[own] + 1, found.offsets[row + 1])
                near = np.zeros(len(found.hashes) + 1, np.int64)
                np.add.at(near, begin, 1)
                np.add.at(near, end, -1)
                row_end = np.repeat(found.offsets[1:], np.diff(found.offsets))
                starts = np.flatnonzero((np.cumsum(near)[:-1] > 0) & (np.arange(len(row_end)) + PASSAGE_WORDS <= row_end))
                rows = np.searchsorted(found.offsets, starts, side="right") - 1
                shift = found.row_starts[rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(W.run_hashes(found.hashes, starts, starts + PASSAGE_WORDS).view(np.int64)), pa.array(ids[low + rows]),
                     *(pa.array(x.astype(np.int32)) for x in (starts - found.offsets[rows], found.starts[starts] - shift,
                                                              found.ends[starts + PASSAGE_WORDS - 1] - shift))],
                    names=["digest", "doc_id", "at", "start", "end"])

    return docs.join(listed, "doc_id").select("doc_id", "text", "at", "reach").mapInArrow(compare, "digest long, doc_id long, at int, start int, end int")


def _repeated_pieces(docs: DataFrame) -> DataFrame:
    """(doc_id, first, at, n_words, start, end) of stretches of at least ``PASSAGE_WORDS`` words that an earlier document has too."""
    work, ids = Workspace(docs.sparkSession, "shared-passages"), [F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("size")]
    chunks = work.keep(chunk_documents(docs), "chunks")
    shared = chunks.groupBy("chunk").agg(*ids, (F.min("around") != F.max("around")).alias("varied")).where("first < last").select("chunk", "size", "varied")
    chunks = work.keep(attach_groups(chunks, work.keep(shared, "shared-chunks"), ["chunk"]).drop("chunk", "size"), "found-chunks")
    holders = work.keep(chunks.groupBy("around").agg(*ids[::2]), "holders")
    chunks = work.keep(attach_groups(chunks, holders, ["around"]), "compared-chunks")
    whole = chunks.where((F.col("doc_id") > F.col("first")) & (F.col("n_words") >= PASSAGE_WORDS))

    runs = work.keep(_runs_near(docs, chunks.where("doc_id = first and varied")), "runs")
    repeats = work.keep(runs.groupBy("digest").agg(*ids).where("first < last").drop("last"), "shared-runs")
    single = attach_groups(runs, repeats, ["digest"]).where("doc_id > first").withColumn("n_words", F.lit(PASSAGE_WORDS))
    columns = ["doc_id", "first", "at", F.col("n_words").cast("int").alias("n_words"), "start", "end"]
    return whole.select(*columns).union(single.select(*columns))


PASSAGE_SCHEMA = "doc_id long, first_doc_id long, start long, end long, n_words long"


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, first_doc_id, start, end, n_words) of each passage that an earlier document has too.

    A passage is made of runs of over 50 words that are the same in a document with a smaller
    id, whatever blanks lie between the words. ``start`` and ``end`` are UTF-8 bytes of the
    text; ``first_doc_id`` is the smallest id among the earlier documents it was found in.
    Rows without id or text have none; documents with the same id count as one. Texts are
    compared whole, however long. Clean documents have no row, an empty table gives none.
    """
    repeats = _repeated_pieces(id_and_text(docs)).groupBy("doc_id").agg(F.collect_list(F.struct("at", "n_words", "start", "end", "first")).alias("pieces"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = batch.column("doc_id").to_numpy(zero_copy_only=False), []
            listed, offsets = batch.column("pieces"), np.append(0, np.cumsum(batch.column("pieces").value_lengths().to_numpy(zero_copy_only=False)))
            fields = [x.to_numpy(zero_copy_only=False).astype(np.int64) for x in listed.flatten().flatten()]
            for doc_id, low, high in zip(ids.tolist(), offsets[:-1], offsets[1:]):
                order = np.argsort(fields[0][low:high], kind="stable")
                at, count, start, end, first = (x[low:high][order] for x in fields)
                reach = np.maximum.accumulate(at + count)
                new = np.flatnonzero(np.append(True, at[1:] > reach[:-1]))
                out += zip([doc_id] * len(new), np.minimum.reduceat(first, new).tolist(), start[new].tolist(), np.maximum.reduceat(end, new).tolist(),
                           (np.maximum.reduceat(at + count, new) - at[new]).tolist())
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "first_doc_id", "start", "end", "n_words"])

    return repeats.mapInArrow(merge, PASSAGE_SCHEMA)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents with each shared passage left in its first holder only; all columns and rows stay."""
    spans = Workspace(docs.sparkSession, "repeated-passages").keep(
        repeated_passages(docs).groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_spans"))
        .withColumnRenamed("doc_id", "_repeats_of"), "spans")
    # What lies between the passages, by bytes.
    raw = F.col("text").cast("binary")
    kept = F.transform(F.concat("_spans", F.array(F.struct(F.octet_length("text").cast("long").alias("start"), F.lit(0).cast("long").alias("end")))),
                       lambda s, i: F.substring(raw, (F.coalesce(F.get("_spans", i - 1)["end"], F.lit(0)) + 1).cast("int"),
                                                (s["start"] - F.coalesce(F.get("_spans", i - 1)["end"], F.lit(0))).cast("int")))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(
        F.aggregate(kept, F.lit(b""), lambda a, b: F.concat(a, b)).cast("string"))
    return docs.join(spans, docs["doc_id"] == spans["_repeats_of"], "left").withColumn("text", text).select(*docs.columns)
