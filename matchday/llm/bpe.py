"""Byte-level BPE encoding and decoding with a lazily built transducer.

A tokenization is the one BPE produces exactly if every two neighbouring tokens,
joined and encoded again, give the same two tokens.  That local rule turns the
merge list into a finite-state transducer.  While it reads bytes it follows all
tokenizations that are still possible, each a run of finished tokens and the
beginning of the next.  Tokens on which all of them agree are emitted at once;
no token is longer than the vocabulary's longest, so the lookahead is bounded.
Sets of possibilities become states when a text first needs them, and known
transitions are then plain table lookups.

Decoding joins the tokens' bytes piece by piece and passes them through an
incremental UTF-8 decoder, which holds back a character cut by a piece's end.
"""

from __future__ import annotations

import base64
import codecs
import marshal
import os
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Contractions, then runs of letters, of digits and of other signs with an optional space before, then white space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
MAX_STATES = 200_000
MAX_PAIRS = 200_000
MAX_PIECES = 300_000
BATCH_BYTES = 1 << 20

# Of each possible tokenization: the tokens not yet emitted, the last token (-1: none), the next one's beginning in the trie.
State = tuple[tuple[tuple[int, ...], int, int], ...]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _packed(state: State) -> bytes:
    """The state in a fraction of its tuples' memory; equal states give equal bytes."""
    return marshal.dumps(state, 2)


class Transducer:
    """Encodes pieces of bytes; states and transitions are built when first needed.

    A state lists the possible tokenizations, that with the longest unfinished
    token first.  Exactly one of them has just finished a token: the one BPE
    would give if the piece ended here.
    """

    START: State = (((), -1, 0),)

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.trie: dict[int, int] = {}  # node << 8 | byte -> node
        self.ends = [-1]  # the token that ends at a node
        self.inner = [True]  # whether a longer token goes on from a node
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                self.inner[node] = True
                node = self.trie.setdefault(node << 8 | byte, len(self.ends))
                if node == len(self.ends):
                    self.ends.append(-1)
                    self.inner.append(False)
            self.ends[node] = rank
        self.pairs: dict[int, bool] = {}
        self._forget()

    def _forget(self) -> None:
        start = _packed(self.START)
        self.numbers: dict[bytes, int] = {start: 0}
        self.states: list[bytes] = [start]
        self.moves: dict[int, int] = {}  # state << 8 | byte -> state
        self.emitted: dict[int, tuple[int, ...]] = {}  # the tokens agreed on in such a move, if any

    def _merged(self, piece: bytes) -> list[bytes]:
        """BPE by its definition, for the few bytes of one or two tokens."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks) + 1), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank > len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, last: int, token: int) -> bool:
        pair = last << 32 | token
        fits = self.pairs.get(pair)
        if fits is None:
            if len(self.pairs) >= MAX_PAIRS:
                self.pairs.clear()
            expected = [self.tokens[last], self.tokens[token]] if last >= 0 else [self.tokens[token]]
            fits = self.pairs[pair] = self._merged(b"".join(expected)) == expected
        return fits

    def _move(self, state: State, byte: int) -> tuple[State, tuple[int, ...]]:
        following, finished = [], None
        trie, ends, inner = self.trie, self.ends, self.inner
        for waiting, last, node in state:
            node = trie.get(node << 8 | byte)
            if node is None:
                continue
            token = ends[node]
            if finished is None and token >= 0 and self._fits(last, token):
                finished = ((*waiting, token), token, 0)
            if inner[node]:
                following.append((waiting, last, node))
        following.append(finished)
        if following[0][0] == ():
            return tuple(following), ()
        agreed = os.path.commonprefix([waiting for waiting, _, _ in following])
        n = len(agreed)
        return tuple((waiting[n:], last, node) for waiting, last, node in following), tuple(agreed)

    def encode(self, piece: bytes) -> tuple[int, ...]:
        if piece in self.ranks:
            return (self.ranks[piece],)
        if len(self.states) >= MAX_STATES:
            self._forget()
        at, out, moves, emitted = 0, [], self.moves, self.emitted
        for byte in piece:
            move = at << 8 | byte
            following = moves.get(move)
            if following is None:
                state, agreed = self._move(marshal.loads(self.states[at]), byte)
                packed = _packed(state)
                following = moves[move] = self.numbers.setdefault(packed, len(self.states))
                if following == len(self.states):
                    self.states.append(packed)
                if agreed:
                    emitted[move] = agreed
            if move in emitted:
                out.extend(emitted[move])
            at = following
        return (*out, *marshal.loads(self.states[at])[-1][0])


class Pieces(dict[str, bytes]):
    """The tokens of the pieces met so far, as 32-bit integers; a new piece is encoded when asked for."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MAX_PIECES:
            self.clear()
        ids = self[piece] = array("i", self.transducer.encode(piece.encode())).tobytes()
        return ids


class Codec:
    """Encodes and decodes whole texts; remembers the pieces it met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pieces = Pieces(Transducer(ranks))
        self.tokens = self.pieces.transducer.tokens

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, SPLIT.findall(text))), np.int32)

    def decode(self, ids: np.ndarray, step: int = 4096) -> Iterator[str]:
        """The text in chunks of whole characters, from ``step`` tokens at a time."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for start in range(0, len(ids), step):
            yield decoder.decode(b"".join(map(self.tokens.__getitem__, ids[start : start + step].tolist())))
        yield decoder.decode(b"", True)


@cache
def _codec(name: str) -> Codec:
    return Codec(read_ranks(SparkFiles.get(name)))


def _slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Parts of batches with a few MB in one column, so that long values don't add up."""
    for batch in batches:
        sizes = batch.column(column).nbytes
        step = max(1, int(len(batch) * min(1, BATCH_BYTES / max(1, sizes))))
        for start in range(0, len(batch), step):
            part = batch.slice(start, step)
            yield part, part.column(column)


def _plus(df: DataFrame, name: str, kind: T.DataType) -> tuple[DataFrame, T.StructType]:
    """``df`` without a column ``name``, and its schema with one at the end."""
    df = df.drop(name)
    return df, T.StructType([*df.schema.fields, T.StructField(name, kind)])


def _add(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with ``ids array<int>``, the tokens of ``text`` (null: none).

    ``ranks_path`` is a file of ranks on the driver; Spark ships it to the executors.
    An earlier column named ``ids`` is replaced.
    """
    docs.sparkSession.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch, texts in _slices(batches, "text"):
            ids = [codec.encode(text or "") for text in texts.to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield _add(batch, "ids", pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids])))

    docs, schema = _plus(docs, "ids", T.ArrayType(T.IntegerType()))
    return docs.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``decoded string``, the text of ``ids`` (null: empty)."""
    encoded.sparkSession.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch, ids in _slices(batches, "ids"):
            texts = ["".join(codec.decode(row.values.to_numpy())) if row.is_valid else "" for row in ids]
            yield _add(batch, "decoded", pa.array(texts, pa.string()))

    encoded, schema = _plus(encoded, "decoded", T.StringType())
    return encoded.mapInArrow(decode, schema)
