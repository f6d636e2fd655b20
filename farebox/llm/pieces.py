"""SentencePiece BPE encoding and decoding from a prefix table.

A BPE encoding is the only token sequence in which every neighbouring pair is
*compatible*: encoding the two tokens' joined text gives the same two tokens.
So the last token of each prefix of a word is unique. It is found among the
vocabulary pieces that end at that prefix (one automaton pass lists them) as the
one that is compatible with the last token of the prefix before it. The ids are
then read backwards from the end of the table.

Work is split where no piece can reach across: in front of every run of blanks.
Words repeat, so each worker keeps the encodings of recent ones.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from farebox.llm.frames import id_and_text

BLANK = "▁"
# A worker forgets its remembered words when there are this many.
REMEMBERED_WORDS = 500_000
# The same for pairs of pieces whose compatibility is known.
REMEMBERED_PAIRS = 1_000_000
# Longer words are encoded each time, so that what is remembered stays small.
REMEMBERED_LENGTH = 64

_UNITS = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


class _Remembered(dict):
    """Encodings of recent words; a missing one is worked out on first use."""

    def __init__(self, encode_word):
        super().__init__()
        self._encode_word = encode_word

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self._encode_word(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class PieceCodec:
    """Encoder and decoder for a SentencePiece BPE model with identity normalisation and byte fallback.

    Raises ValueError for models with other normalisation, algorithms or user-defined pieces.
    """

    def __init__(self, model_bytes: bytes):
        from sentencepiece import sentencepiece_model_pb2 as model_pb2

        model = model_pb2.ModelProto()
        model.ParseFromString(model_bytes)
        rules = model.normalizer_spec
        kinds = {p.type for p in model.pieces}
        if (model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or rules.name != "identity"
                or rules.remove_extra_whitespaces or not rules.escape_whitespaces
                or not rules.add_dummy_prefix or not kinds <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}):
            raise ValueError("the model needs BPE pieces, byte fallback and identity normalisation with a leading blank")
        self.pieces = [p.piece for p in model.pieces]
        self.end_id = self.pieces.index(model.trainer_spec.eos_piece)
        self._ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == _NORMAL}
        if any(BLANK in p.lstrip(BLANK) for p in self._ids):
            raise ValueError("a piece joins the end of one word to the next")
        # Merge order of a piece: a better score merges earlier.
        self._rank = {p.piece: -p.score for p in model.pieces if p.type == _NORMAL}
        self._bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == _BYTE}
        self._lengths = [len(p) for p in self.pieces]
        self._surface = [
            bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE
            else b"" if p.type == _CONTROL
            else model.trainer_spec.unk_surface.encode() if p.type == _UNKNOWN
            else p.piece.replace(BLANK, " ").encode()
            for p in model.pieces]
        self._edges: dict[str, tuple[list, list] | None] = {}
        # Known pairs by first id * number of pieces + second id. One more id stands for
        # "no piece": the start of a word or a character that only bytes can express.
        self._gap = len(self.pieces)
        self._stays: dict[int, bool] = {}
        self._automaton = ahocorasick.Automaton()
        for piece, i in self._ids.items():
            self._automaton.add_word(piece, (len(piece), i))
        self._automaton.make_automaton()
        self.words = _Remembered(self._encode_word)

    def _merge_edges(self, piece: str) -> tuple[list, list] | None:
        """How a piece grows from its characters, seen from its right and left edge.

        Each edge is a list of (symbol at the edge, order of the merge that replaces
        it), inner to outer. None for a piece that its own text does not encode to.
        """
        if piece in self._edges:
            return self._edges[piece]
        symbols, rank = list(piece), self._rank
        right, left = [symbols[-1]], [symbols[0]]
        right_at, left_at = [], []
        while len(symbols) > 1:
            order, at = min((rank.get(a + b, float("inf")), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
            if order == float("inf"):
                self._edges[piece] = None
                return None
            if at == 0:
                left.append(symbols[0] + symbols[1])
                left_at.append(order)
            if at == len(symbols) - 2:
                right.append(symbols[-2] + symbols[-1])
                right_at.append(order)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        never = float("inf")
        out = list(zip(right, [*right_at, never])), list(zip(left, [*left_at, never]))
        self._edges[piece] = out
        return out

    def _pair_stays(self, first: int, second: int) -> bool:
        """Whether the joined text of two pieces encodes to these two pieces.

        Walks both edges through time: a merge across the border happens if it comes
        before the next change on either side; on equal order the leftmost one wins.
        """
        edges = self._merge_edges(self.pieces[second])
        if edges is None or first == self._gap:
            return edges is not None
        right, left = self._merge_edges(self.pieces[first])[0], edges[1]
        i = j = 0
        while True:
            (a, a_changes), (b, b_changes) = right[i], left[j]
            across = self._rank.get(a + b)
            if across is not None and across < a_changes and across <= b_changes:
                return False
            if a_changes == b_changes == float("inf"):
                return True
            if a_changes <= b_changes:
                i += 1
            else:
                j += 1

    def _encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of a run of blanks with the word after it."""
        gap, stays, width = self._gap, self._stays, self._gap + 1
        last = [gap] * (len(word) + 1)  # last[n]: last piece of the first n characters
        for end, (length, piece) in self._automaton.iter(word):
            end += 1
            if last[end] == gap:
                before = last[end - length]
                pair = before * width + piece
                fits = stays.get(pair)
                if fits is None:
                    if len(stays) >= REMEMBERED_PAIRS:
                        stays.clear()
                    fits = stays[pair] = self._pair_stays(before, piece)
                if fits:
                    last[end] = piece
        ids: list[int] = []
        at = len(word)
        while at:
            piece = last[at]
            if piece == gap:
                ids.extend(self._bytes[b] for b in reversed(word[at - 1].encode()))
                at -= 1
            else:
                ids.append(piece)
                at -= self._lengths[piece]
        ids.reverse()
        return tuple(ids)

    def encode(self, text: str | None, end: bool = False) -> list[int]:
        """Ids of a text, as the sentencepiece library gives them; ``end`` adds the end id."""
        ids: list[int] = []
        if text:
            units = _UNITS.findall(BLANK + text.replace(" ", BLANK))
            ids = list(chain.from_iterable(map(self.words.__getitem__, units)))
        if end:
            ids.append(self.end_id)
        return ids

    def decode(self, ids: list[int]) -> str:
        """Text of ids; control ids give nothing and bytes that are no UTF-8 the replacement character."""
        raw = b"".join(map(self._surface.__getitem__, ids))
        return (raw[1:] if raw[:1] == b" " else raw).decode("utf-8", errors="replace")


def _codec_of(model_bytes: bytes, kept: dict = {}) -> PieceCodec:
    """The worker's codec for a model, built once."""
    key = hashlib.sha256(model_bytes).digest()
    if key not in kept:
        kept.clear()
        kept[key] = PieceCodec(model_bytes)
    return kept[key]


ENCODED_SCHEMA = "doc_id long, ids array<int>, decoded string"
DIGEST_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def read_model(path: str) -> bytes:
    """A model file's bytes, which travel to the executors with the tasks."""
    with open(path, "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, model_path: str, end: bool = True) -> DataFrame:
    """(doc_id, ids, decoded) of every row: its token ids and the text they decode to.

    A null text counts as empty and gets the end id alone. Repeated rows stay
    repeated; an empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec_of(model.value)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                ids = [codec.encode(t, end) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())),
                     pa.array([codec.decode(i) for i in ids], pa.string())],
                    names=["doc_id", "ids", "decoded"])

    return id_and_text(docs).mapInArrow(encode, ENCODED_SCHEMA)


def encoding_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every row's encoding with an end id.

    The ids are hashed as decimal numbers joined by one blank, the decoded text as
    UTF-8. Digests are made beside the encoder, so no id list leaves the workers.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec_of(model.value)
        numbers = [str(i) for i in range(len(codec.pieces))]
        for batch in batches:
            counts, id_sums, text_sums = [], [], []
            for value in batch.column("text"):
                ids = codec.encode(value.as_py(), end=True)
                counts.append(len(ids))
                id_sums.append(hashlib.sha256(" ".join(map(numbers.__getitem__, ids)).encode()).hexdigest())
                text_sums.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(id_sums, pa.string()),
                 pa.array(text_sums, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return id_and_text(docs).mapInArrow(digest, DIGEST_SCHEMA)
