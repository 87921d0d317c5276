"""Byte-level byte-pair encoding by a transducer, and decoding as a stream.

The merge ranks of a vocabulary are compiled into a finite-state transducer that reads
bytes and emits tokens. A state tells which beginnings of tokens the last bytes are; it is
made from the trie of all tokens when a text first reaches it, and kept for the next ones.
Each arc lists the tokens that end with its byte. Two neighbouring tokens may stand in an
encoding only if the joined bytes encode to the same two tokens again, and a text has one
row of tokens in which all neighbours may. So of the tokens that end at a byte, one goes on
with what stands before it. Where no longer token is under way, the row up to there is
settled and emitted.

A text is first cut into pieces by ``SPLIT``; a piece that is a token by itself is left whole.
Ids are packed as little-endian unsigned 32-bit integers, the form in which training reads them.

Defined cases: null and empty texts give no ids, null and empty ids an empty text. Bytes
that aren't UTF-8, as when ids were cut inside a character, decode to the replacement character.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: Pieces and pairs of neighbours kept in a process, and the longest piece that is kept.
MOST_KEPT, LONGEST_PIECE = 400_000, 40
#: Tokens decoded at a time.
STREAMED = 1 << 16
#: Rows of a batch that are converted at a time.
ROWS = 100


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ids from lines of base64 text and a rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def merge_pairs(piece: bytes, ranks: dict[bytes, int], until: int = 1) -> list[bytes]:
    """The tokens of a short piece: the pair of lowest rank is merged until none, or ``until`` parts, are left."""
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while len(parts) > until:
        rank, at = min((ranks.get(parts[i] + parts[i + 1], len(ranks)), i) for i in range(len(parts) - 1))
        if rank == len(ranks):
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


class Transducer:
    """Encodes pieces of text. A state is a tuple of trie nodes, the longest beginning first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.token_bytes = ranks, {rank: token for token, rank in ranks.items()}
        self.children: dict[int, int] = {}
        self.token_at: dict[int, int] = {}
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.children.setdefault(node << 8 | byte, len(self.children) + 1)
            self.token_at[node] = rank
        self.extended = {key >> 8 for key in self.children}
        self.states: list[tuple[int, ...]] = [(0,)]
        self.numbers = {(0,): 0}
        self.arcs: dict[int, tuple[int, list[tuple[int, int]]]] = {}
        self.neighbours: dict[int, bool] = {}
        self.halves: dict[bytes, tuple[bytes, bytes] | None] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts whose merge makes a token; none for a byte, and for what no merges make."""
        if token not in self.halves:
            parts = merge_pairs(token, self.ranks, 2)
            self.halves[token] = tuple(parts) if len(parts) == 2 else None
        return self.halves[token]

    def may_follow(self, before: int, token: int) -> bool:
        """Whether ``token`` may stand after ``before``, or first if that is -1.

        Looks back at the parts that met where the two tokens meet, the last merge first. The
        tokens stand if no two such parts would have been merged before they grew.
        """
        pair = before << 32 | token
        if pair in self.neighbours:
            return self.neighbours[pair]
        right = self.token_bytes[token]
        stands = len(right) == 1 or self._halves(right) is not None
        if stands and before >= 0:
            left, ranks, never = self.token_bytes[before], self.ranks, len(self.ranks)
            left_grew = right_grew = never
            while True:
                merged = ranks.get(left + right, never)
                if merged < left_grew and merged <= right_grew:
                    stands = False
                    break
                left_made, right_made = (ranks[part] if len(part) > 1 else -1 for part in (left, right))
                if left_made > right_made:
                    left_grew, left = left_made, self._halves(left)[1]
                elif right_made >= 0:
                    right_grew, right = right_made, self._halves(right)[0]
                else:
                    break
        if len(self.neighbours) > MOST_KEPT:
            self.neighbours.clear()
        self.neighbours[pair] = stands
        return stands

    def _arc(self, number: int, byte: int) -> tuple[int, list[tuple[int, int]]]:
        """The state after a byte, and the (length, token) of all tokens that end with it, the longest first."""
        reached = [n for n in (self.children.get(node << 8 | byte) for node in self.states[number]) if n is not None]
        tokens = [self.token_at[n] for n in reached if n in self.token_at]
        state = (*(n for n in reached if n in self.extended), 0)
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        arc = self.arcs[number << 8 | byte] = self.numbers[state], [(len(self.token_bytes[t]), t) for t in tokens]
        return arc

    def emitted(self, piece: bytes) -> Iterator[list[int]]:
        """The tokens of a piece, in parts, each as soon as it is settled."""
        arcs, neighbours, state = self.arcs, self.neighbours, 0
        row = [-1]  # the token that ends at each byte since the last part
        for byte in piece:
            state, ends = arcs.get(state << 8 | byte) or self._arc(state, byte)
            for length, token in ends:
                before = row[-length]
                stands = neighbours.get(before << 32 | token)
                if stands or stands is None and self.may_follow(before, token):
                    row.append(token)
                    break
            if state == 0:
                yield self._path(row)
                row = row[-1:]
        yield self._path(row)

    def _path(self, row: list[int]) -> list[int]:
        path, at = [], len(row) - 1
        while at > 0:
            path.append(row[at])
            at -= len(self.token_bytes[row[at]])
        return path[::-1]

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        return [token for part in self.emitted(piece) for token in part]


class _Pieces(dict):
    """Packed ids of pieces, remembered for the short ones seen lately."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.transducer.encode(piece.encode("utf-8", "replace")), "<u4").tobytes()
        if len(piece) <= LONGEST_PIECE:
            if len(self) > MOST_KEPT:
                self.clear()
            self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def _compiled(content: bytes) -> _Pieces:
    return _Pieces(Transducer(read_ranks(content)))


@lru_cache(maxsize=2)
def _token_bytes(content: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(content).items()}


def decoded(ids: Iterable[int], token_bytes: dict[int, bytes]) -> Iterator[str]:
    """The text of a stream of ids, in parts; characters may be spread over tokens and parts."""
    machine, part = codecs.getincrementaldecoder("utf-8")("replace"), []
    for token in ids:
        part.append(token_bytes[token])
        if len(part) == STREAMED:
            yield machine.decode(b"".join(part))
            part.clear()
    yield machine.decode(b"".join(part), final=True)


def _in_parts(convert, rows: pa.Array, kind: pa.DataType) -> pa.Array:
    """Converted rows. Only ``ROWS`` of a batch are Python objects at a time, since texts may be long."""
    parts = [pa.array([convert(row) for row in rows.slice(at, ROWS).to_pylist()], kind) for at in range(0, len(rows), ROWS)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def encode(text: Column, ranks: bytes) -> Column:
    """Packed token ids of each text; ``ranks`` is the content of a vocabulary's rank file."""
    split = regex.compile(SPLIT).findall

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        pieces = _compiled(ranks)
        return _in_parts(lambda t: b"".join(map(pieces.__getitem__, split(t))), texts, pa.binary())

    return ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, ranks: bytes) -> Column:
    """The text of packed token ids."""
    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        token_bytes = _token_bytes(ranks)
        return _in_parts(lambda b: "".join(decoded(np.frombuffer(b, "<u4").tolist(), token_bytes)), rows, pa.string())

    return text(F.coalesce(ids, F.lit(b"")))
