"""Byte-level BPE encoding and decoding of text columns.

Texts are cut into pieces first: letters, digits or other signs with one leading space, English
contractions, and runs of white space. Every character has a class; reading a character of a class turns
one state of the piece under way into the next, so a stretch of text is a function from state to state.
These functions compose associatively, which lets numpy find all piece boundaries of a block at once.
Each different piece is then merged by rank once and cached.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rxsignal.llm.frames import without
from rxsignal.llm.text import hash_spans, text_blocks

CACHED_PIECES = 300_000
_LONG = 64  # bytes; longer pieces are merged with a heap
_NEVER = 1 << 30  # rank of a pair that doesn't merge

# Classes of characters. White space is told apart by whether it is the last before something else.
LETTER, DIGIT, SIGN, SHORT, LONG, GLUE, LAST, SPACES, END = range(9)
# States of the piece under way: nothing to extend, a space that joins what follows, and so on;
# TAIL1 and TAIL2 expect so many more letters of a contraction.
FREE, JOIN, IN_LETTERS, IN_DIGITS, IN_SIGNS, IN_SPACES, TAIL1, TAIL2 = range(8)
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _machine() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether the character begins a piece, by class * 8 + state."""
    step, begins = np.zeros((9, 8), np.uint8), np.ones((9, 8), bool)
    for kind, state in ((LETTER, IN_LETTERS), (DIGIT, IN_DIGITS), (SIGN, IN_SIGNS)):
        step[kind] = state
        begins[kind, [state, JOIN]] = False
    for kind, state in ((SHORT, TAIL1), (LONG, TAIL2)):  # an apostrophe within signs or after a space is a sign
        step[kind] = state
        step[kind, [IN_SIGNS, JOIN]] = IN_SIGNS
        begins[kind, [IN_SIGNS, JOIN]] = False
    step[GLUE], step[LAST], step[SPACES], step[END] = JOIN, FREE, IN_SPACES, FREE
    begins[SPACES, IN_SPACES] = False
    step[:, TAIL2], step[:, TAIL1] = TAIL1, FREE
    begins[:, [TAIL1, TAIL2]] = False
    step[END], begins[END] = FREE, False
    return step.ravel(), begins.ravel()


_STEP, _BEGINS = _machine()


@lru_cache(1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": DIGIT}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = SPACES
    return table


def piece_starts(points: np.ndarray, ends: np.ndarray, width: int = 128) -> np.ndarray:
    """Mark the code points that begin a piece. `ends` marks the separators that follow each text."""
    kind = _classes()[points]
    kind[ends] = END
    after = np.append(points[1:], 0)
    then = np.append(after[1:], 0)
    quote = np.flatnonzero(points == ord("'"))
    one, two = after[quote], then[quote]
    kind[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pair = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    kind[quote[pair]] = LONG
    white = kind == SPACES
    last = white & ~np.append(white[1:], True) & (np.append(kind[1:], END) != END)
    kind[last] = np.where(points[last] == 32, GLUE, LAST)

    n = len(kind)
    rows = -(-n // width)
    grid = np.full(rows * width, END, np.intp)
    grid[:n] = kind
    grid = np.ascontiguousarray(grid.reshape(rows, width).T * 8)
    # Each row of the text as a function: the state it ends in, for each state it may begin in.
    ends_in = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for column in grid:
        ends_in = np.take(_STEP, column[:, None] + ends_in, mode="clip")
    reach = 1
    while reach < rows:  # compose with all rows before, doubling the reach
        ends_in[reach:] = np.take_along_axis(ends_in[reach:], ends_in[:-reach].astype(np.intp), 1)
        reach *= 2
    state = np.concatenate([[FREE], ends_in[:-1, FREE]]).astype(np.uint8)
    starts = np.empty((width, rows), bool)
    for i, column in enumerate(grid):
        at = column + state
        starts[i], state = _BEGINS[at], _STEP[at]
    return starts.T.ravel()[:n]


class Encoder:
    """Merges pieces by rank. `ranks` is the content of a rank file: a token in base 64 and its rank on each line."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.single = [self.ranks[bytes([b])] for b in range(256)]
        self.tokens = dict(sorted((rank, token) for token, rank in self.ranks.items()))
        self.pairs = {}
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                left, right = self.ranks.get(token[:i]), self.ranks.get(token[i:])
                if left is not None and right is not None:
                    self.pairs[left << 32 | right] = rank
        self.pair_keys = np.array(sorted(self.pairs) + [2**63 - 1])
        self.pair_values = np.array([self.pairs[k] for k in self.pair_keys[:-1].tolist()] + [0])
        self.bytes = np.array(self.single)
        self.cache: dict[bytes, tuple[int, ...]] = {}
        lengths = np.zeros(max(self.tokens) + 1, np.int64)
        lengths[list(self.tokens)] = [len(t) for t in self.tokens.values()]
        self.lengths, self.at = lengths, np.cumsum(lengths) - lengths
        self.content = np.frombuffer(b"".join(self.tokens.values()), np.uint8)

    def merge(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of each piece: the adjacent pair of lowest rank merges first, the leftmost of equals."""
        out = [(whole,) if (whole := self.ranks.get(piece)) is not None else None for piece in pieces]
        rest = []
        for i, piece in enumerate(pieces):
            if out[i] is None and len(piece) > _LONG:
                out[i] = self._merge_long([self.single[b] for b in piece])
            elif out[i] is None:
                rest.append(i)
        counts, ids = self._merge_short([pieces[i] for i in rest])
        ids, end = ids.tolist(), 0
        for i, n in zip(rest, counts.tolist()):
            out[i] = tuple(ids[end:(end := end + n)])
        return out

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.searchsorted(self.pair_keys, pair)
        return np.where(self.pair_keys[at] == pair, self.pair_values[at], _NEVER)

    def _merge_short(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All pieces at once, one merge of each a round: number of ids of each piece, and the ids."""
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        parts = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), counts)
        rank = np.full(len(parts), _NEVER)  # of the pair that each part begins
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inner] = self._pair_ranks(parts[inner], parts[inner + 1])
        done_owner, done_parts = [], []
        while len(parts):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            low = np.minimum.reduceat(rank << 32 | np.arange(len(parts)), starts)
            more = low >> 32 < _NEVER
            if not more.all():  # set finished pieces aside
                on = np.repeat(more, np.diff(np.append(starts, len(parts))))
                done_owner.append(owner[~on])
                done_parts.append(parts[~on])
                low = low[more]
                low -= np.cumsum(~on)[low & 0xFFFFFFFF]
                parts, owner, rank = parts[on], owner[on], rank[on]
                if not len(parts):
                    break
            at = low & 0xFFFFFFFF
            parts[at] = low >> 32
            keep = np.ones(len(parts), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))  # each piece before has lost a part
            parts, owner, rank = parts[keep], owner[keep], rank[keep]
            ends = np.append(owner[1:] != owner[:-1], True)
            rank[at] = _NEVER
            right = at[~ends[at]]
            rank[right] = self._pair_ranks(parts[right], parts[right + 1])
            left = at[at > 0] - 1
            left = left[~ends[left]]
            rank[left] = self._pair_ranks(parts[left], parts[left + 1])
        owner = np.concatenate([np.zeros(0, np.int64), *done_owner])
        order = np.argsort(owner, kind="stable")
        return np.bincount(owner, minlength=len(pieces)), np.concatenate([np.zeros(0, np.int64), *done_parts])[order]

    def _merge_long(self, parts: list[int]) -> tuple[int, ...]:
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank = lambda i: self.pairs.get(parts[i] << 32 | parts[after[i]]) if after[i] < n else None
        heap = [(r, i, parts[i], parts[i + 1]) for i in range(n - 1) if (r := rank(i)) is not None]
        heapq.heapify(heap)
        while heap:
            low, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue  # one of the two has merged since
            parts[i], parts[j] = low, -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and (r := rank(k)) is not None:
                    heapq.heappush(heap, (r, k, parts[k], parts[after[k]]))
        return tuple(p for p in parts if p >= 0)

    def encode(self, column: pa.ChunkedArray | pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each block of texts: token ids, and where each text's ids begin and end."""
        for _, _, content, at in text_blocks(column):
            data = content.tobytes()
            texts = [data[a:b].decode() for a, b in zip(at[:-1], at[1:])]
            points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
            size = 1 + (points >= 0x80).astype(np.int8) + (points >= 0x800) + (points >= 0x10000)
            ends = np.cumsum([len(t) + 1 for t in texts]) - 1
            size[ends] = 0
            place = np.cumsum(size, dtype=np.int64) - size
            starts = place[piece_starts(points, ends)]
            stops = np.append(starts[1:], len(content))
            if not len(starts):
                yield np.zeros(0, np.int32), np.zeros(len(at), np.int64)
                continue
            _, first, which = np.unique(hash_spans(content, starts, stops), return_index=True, return_inverse=True)
            cache = self.cache
            if len(cache) > CACHED_PIECES:
                cache.clear()
            pieces = [data[a:b] for a, b in zip(starts[first].tolist(), stops[first].tolist())]
            new = [piece for piece in pieces if piece not in cache]
            merged = dict(zip(new, self.merge(new)))
            ids = [cache[piece] if piece in cache else merged[piece] for piece in pieces]
            cache.update((piece, known) for piece, known in merged.items() if len(piece) <= _LONG)
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter(chain.from_iterable(ids), np.int32, counts.sum())
            begins = np.cumsum(counts) - counts
            yield flat[_ranges(begins[which], counts[which])], np.append(0, np.cumsum(counts[which]))[np.searchsorted(starts, at)]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the tokens stand for."""
        return self.content[_ranges(self.at[ids], self.lengths[ids])]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of many slices, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


@lru_cache(2)
def _encoder(ranks: bytes) -> Encoder:
    return Encoder(ranks)


def _ranks(spark: SparkSession, path: str):
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add token_ids, the ids of each whole text; a column of this name is replaced.

    `ranks_path` is a rank file that the driver can read. Special tokens are ordinary text. Null and
    empty texts have no ids. A text of any length is encoded whole.
    """
    docs = without(docs, "token_ids")
    ranks = _ranks(docs.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            row = 0
            for ids, at in encoder.encode(batch.column(text)):
                part = batch.slice(row, len(at) - 1)
                row += len(at) - 1
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "token_ids"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType()))]))


def decode_tokens(tokens: DataFrame, ranks_path: str, ids: str = "token_ids") -> DataFrame:
    """Add decoded, the bytes that each row's token ids stand for; a column of this name is replaced. Null ids: no bytes."""
    tokens = without(tokens, "decoded")
    ranks = _ranks(tokens.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                lists = part.column(ids)
                flat = lists.flatten().to_numpy(zero_copy_only=False)
                ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                sums = np.append(0, np.cumsum(encoder.lengths[flat]))
                content, at = encoder.decode(flat).tobytes(), sums[np.append(0, ends)]
                texts = pa.array([content[a:b] for a, b in zip(at[:-1], at[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])

    return tokens.mapInArrow(run, T.StructType([*tokens.schema.fields, T.StructField("decoded", T.BinaryType())]))
