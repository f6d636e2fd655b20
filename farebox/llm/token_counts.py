"""Token counts of documents of any length, from encodings of overlapping chunks.

A long text is encoded in chunks that overlap. Inside an overlap both encodings
are compared by byte position. Where they agree on a stable border, the left
chunk counts up to it and the right chunk from it on; where they agree on none,
the overlap grows until they do, at most to the whole text.

What makes a border stable depends on the library. In a BPE encoding every
neighbouring pair of tokens is valid by itself, and only one sequence of valid
pairs exists for a text, so one token that both chunks place on the same bytes
proves the splice (``sentencepiece``). Where a pattern first cuts the text into
words that are encoded one by one (``tokenizers``), the start of a word that both
chunks place on the same character proves it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farebox.llm.frames import id_and_text

CHUNK_CHARS = 8_192
OVERLAP_CHARS = 256
CONTEXT_TOKENS = 4_096


class PieceEncoder:
    """Chunks of a SentencePiece BPE model: borders are tokens, at their first byte."""

    def __init__(self, model_bytes: bytes):
        import sentencepiece

        self._library = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        size = self._library.get_piece_size()
        self._widths = np.array([1 if self._library.is_byte(i) else len(self._library.id_to_piece(i).replace("▁", " ").encode())
                                 for i in range(size)], dtype=np.int64)
        if any(self._library.is_unused(i) for i in range(size)) or self._library.encode("\x00") == [self._library.unk_id()]:
            raise ValueError("the model needs byte fallback and no unused pieces")

    def counts(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._library.encode(texts, num_threads=1)]

    def chunk(self, text: str) -> tuple[np.ndarray, int]:
        """(borders, count): a row (first byte, token id) for each token."""
        ids = np.array(self._library.encode(text), dtype=np.int64)
        # The library puts one blank in front of the text.
        starts = np.cumsum(self._widths[ids]) - self._widths[ids] - 1
        return np.stack([starts, ids], axis=1), len(ids)

    def size(self, text: str) -> int:
        return len(text.encode())


class PatternEncoder:
    """Chunks of a ``tokenizers`` file: borders are tokens that begin a word, at their first character."""

    def __init__(self, model_bytes: bytes):
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_buffer(model_bytes)
        self._library.no_truncation()
        self._library.no_padding()

    def counts(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self._library.encode_batch(texts, add_special_tokens=False)]

    def chunk(self, text: str) -> tuple[np.ndarray, int]:
        """(borders, count): a row (first character, token id) for each token, with id -1 inside words."""
        found = self._library.encode(text, add_special_tokens=False)
        starts = np.array([a for a, _ in found.offsets], dtype=np.int64)
        words = np.array([-1 if w is None else w for w in found.word_ids], dtype=np.int64)
        first = np.ones(len(words), dtype=bool)
        first[1:] = words[1:] != words[:-1]
        ids = np.where(first & (words >= 0), np.array(found.ids, dtype=np.int64), -1)
        return np.stack([starts, ids], axis=1).reshape(-1, 2), len(ids)

    def size(self, text: str) -> int:
        return len(text)


def shared_border(left: np.ndarray, right: np.ndarray, shift: int) -> tuple[int, int] | None:
    """Index in each chunk of a border both agree on, nearest the middle of those; None if there is none.

    ``shift`` is the position in the left chunk where the right one begins. The
    outermost tokens of both chunks are left out, as the cut may have changed them.
    """
    a, b = left[:-1], right[1:] + np.array([shift, 0])
    a_keys, b_keys = a[a[:, 1] >= 0], b[b[:, 1] >= 0]
    both = np.intersect1d(a_keys[:, 0] << 20 | a_keys[:, 1], b_keys[:, 0] << 20 | b_keys[:, 1], assume_unique=False)
    if not len(both):
        return None
    at = both[len(both) // 2]
    position, token = at >> 20, at & ((1 << 20) - 1)
    i = int(np.flatnonzero((a[:, 0] == position) & (a[:, 1] == token))[0])
    j = int(np.flatnonzero((b[:, 0] == position) & (b[:, 1] == token))[0]) + 1
    return i, j


def count_long(encoder, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of one text, spliced from chunks of ``chunk`` characters."""
    begin, end = 0, min(chunk, len(text))
    borders, count = encoder.chunk(text[begin:end])
    done = 0  # tokens before the current chunk's first counted one
    first = 0
    while end < len(text):
        reach = overlap
        while True:
            start = max(begin, end - reach)
            stop = min(len(text), end + chunk)
            following, following_count = encoder.chunk(text[start:stop])
            if start == begin:
                # The overlap is the whole chunk: the new one replaces it, first token included.
                splice = first, first
                break
            splice = shared_border(borders[first:], following, encoder.size(text[begin:start]))
            if splice is not None:
                splice = splice[0] + first, splice[1]
                break
            reach *= 2
        if start == begin and first:
            return encoder.counts([text])[0]
        done += splice[0] - first
        begin, end, borders, count, first = start, stop, following, following_count, splice[1]
    return done + count - first


def _encoder_of(name: str, model_bytes: bytes, kept: dict = {}):
    """The worker's encoder for a tokenizer file, built once."""
    key = hashlib.sha256(model_bytes).digest()
    if key not in kept:
        kept.clear()
        kept[key] = PatternEncoder(model_bytes) if name.endswith(".json") else PieceEncoder(model_bytes)
    return kept[key]


COUNT_SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every row, without begin, end or other added tokens.

    A null or empty text has 0 of both. Repeated rows stay repeated; an empty table
    gives an empty result. ``over_limit`` tells texts of more than ``limit`` tokens.
    """
    with open(tokenizer_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder_of(tokenizer_path, model.value)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                texts = [t or "" for t in part.column("text").to_pylist()]
                short = [i for i, t in enumerate(texts) if len(t) <= CHUNK_CHARS]
                tokens = np.zeros(len(texts), dtype=np.int64)
                tokens[short] = encoder.counts([texts[i] for i in short])
                for i, text in enumerate(texts):
                    if len(text) > CHUNK_CHARS:
                        tokens[i] = count_long(encoder, text)
                sizes = np.array([len(t.encode()) for t in texts], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), pa.array(tokens), pa.array(tokens > limit)],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return id_and_text(docs).mapInArrow(count, COUNT_SCHEMA)
