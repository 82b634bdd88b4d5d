"""Search of documents for passages of benchmark items, by the Wu-Manber method on words.

All windows of benchmark words are searched at once. A table tells for each block of two words how far
the search may move on without missing a window; where it may not move, the block's bucket names the
windows that end in it, and these are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxsignal.llm.frames import materialize, text_bytes, without
from rxsignal.llm.text import ALPHANUMERIC, covered, split_words, text_blocks

PATTERN_BYTES = 16 << 20  # benchmark text that is searched for in one pass; each process needs about five times as much memory
_STRETCH = 256  # positions that one cursor searches
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Windows:
    """Windows of `size` words, ready to be searched for: where each starts in `words`, and the code of the item that holds it."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, items: np.ndarray, size: int):
        self.words, self.size, self.block = words, size, min(2, size)
        ends = self._ends(starts, size - 1)
        order = np.argsort(ends, kind="stable")
        self.starts, self.items, self.ends = starts[order], items[order], ends[order]
        self.bits = np.uint64(64 - int(np.clip(np.ceil(np.log2(8 * size * len(starts) + 1)), 10, 24)))
        self.shift = np.full(1 << (64 - int(self.bits)), size - self.block + 1, np.int32)
        for i in range(self.block - 1, size):
            np.minimum.at(self.shift, (self._ends(starts, i) >> self.bits).astype(np.int64), size - 1 - i)

    def _ends(self, starts: np.ndarray, i: int) -> np.ndarray:
        """The block that ends in word i of each window."""
        return self._block(self.words[starts + (i - 1)] if self.block == 2 else None, self.words[starts + i])

    @staticmethod
    def _block(before: np.ndarray | None, last: np.ndarray) -> np.ndarray:
        return (last if before is None else last ^ (before << np.uint64(1) | before >> np.uint64(63))) * _FACTOR

    def search(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of occurrences, and the window that occurs there. Text t has the words first[t] to first[t + 1]."""
        low, high = first[:-1] + self.size - 1, first[1:]
        low, high = low[low < high], high[low < high]
        parts = -(-(high - low) // _STRETCH)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        at = np.repeat(low, parts) + nth * _STRETCH
        stop = np.minimum(at + _STRETCH, np.repeat(high, parts))
        places, blocks = [], []
        while len(at):
            block = self._block(words[at - 1] if self.block == 2 else None, words[at])
            move = self.shift[(block >> self.bits).astype(np.int64)]
            here = move == 0
            places.append(at[here])
            blocks.append(block[here])
            at = at + np.maximum(move, 1)
            on = at < stop
            at, stop = at[on], stop[on]
        place = np.concatenate([np.zeros(0, np.int64), *places]) - self.size + 1
        block = np.concatenate([np.zeros(0, np.uint64), *blocks])
        candidate, end = np.searchsorted(self.ends, block, "left"), np.searchsorted(self.ends, block, "right")
        starts, which = [], []
        while len(place):
            on = candidate < end
            place, candidate, end = place[on], candidate[on], end[on]
            same, window = place, candidate
            for i in range(self.size):
                equal = words[same + i] == self.words[self.starts[window] + i]
                same, window = same[equal], window[equal]
            starts.append(same)
            which.append(window)
            candidate = candidate + 1
        return np.concatenate([np.zeros(0, np.int64), *starts]), np.concatenate([np.zeros(0, np.int64), *which])


def benchmark_windows(texts: pa.ChunkedArray, size: int) -> list[Windows]:
    """All windows of the texts by length: `size` words, or the whole text if it has fewer."""
    found: dict[int, tuple[list, list]] = {}
    hashes, before = [np.zeros(0, np.uint64)], 0
    for row, _, content, at in text_blocks(texts):
        words = split_words(content, at, ALPHANUMERIC, lower=True)
        for item, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist()), row):
            if a < b:
                n = min(size, b - a)
                starts = np.arange(before + a, before + b - n + 1, dtype=np.int32)
                found.setdefault(n, ([], []))[0].append(starts)
                found[n][1].append(np.full(len(starts), item, np.int32))
        hashes.append(words.hashes)
        before += len(words.hashes)
    all_words = np.concatenate(hashes)  # stored once, for windows of all lengths
    return [Windows(all_words, np.concatenate(starts), np.concatenate(items), n) for n, (starts, items) in found.items()]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                            item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add to each document n_words, n_hit (words inside an occurrence), found_items (ids as strings, sorted) and
    hit_words (a bit for each word, first word first).

    A benchmark item's windows are its runs of `window` consecutive words, or all its words if it has
    fewer. Words are runs of digits, letters and non-ASCII characters, ASCII in lower case, told apart by
    64-bit hashes. Null and empty texts have no words, so nothing is found in or by them. An item without
    an id marks words but isn't listed; rows of one id are one item. Columns named like a result are
    replaced. Of the benchmark, about PATTERN_BYTES are searched for at a time; a larger one takes
    several passes over the documents, which are stored in between, so that no process holds the words of two passes.
    """
    docs = without(docs, "n_words", "n_hit", "found_items", "hit_words")
    passes = max(1, -(-text_bytes(benchmark, item_text) // PATTERN_BYTES))
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    out = docs.withColumns({"n_words": F.lit(None).cast("long"), "n_hit": F.lit(None).cast("long"),
                            "found_items": F.lit(None).cast("array<string>"), "hit_words": F.lit(None).cast("binary")})
    for number in range(passes):
        own = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == number).toArrow()
        patterns = docs.sparkSession.sparkContext.broadcast((benchmark_windows(own["text"], window), own["id"].to_pylist()))
        out = out.mapInArrow(_search(patterns, text), out.schema)
        if number + 1 < passes:
            out = materialize(out, "searched")
    return out


def _search(patterns, text: str):
    """A pass over documents that adds what the given windows hit to what earlier passes found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, ids = patterns.value
        for batch in batches:
            for low, high, content, at in text_blocks(batch.column(text)):
                words = split_words(content, at, ALPHANUMERIC, lower=True)
                first, n = words.first, len(words.hashes)
                hit, found = np.zeros(n, bool), [np.zeros((0, 2), np.int64)]
                for windows in groups:
                    starts, which = windows.search(words.hashes, first)
                    hit |= covered(n, starts, windows.size)
                    row = np.searchsorted(first, starts, "right") - 1
                    found.append(np.unique(np.stack([row, windows.items[which]], 1), axis=0))
                part = batch.slice(low, high - low)
                before = {name: part.column(name) for name in ("found_items", "hit_words")}
                items = [set(x or ()) for x in before["found_items"].to_pylist()]
                for row, item in np.concatenate(found).tolist():
                    if ids[item] is not None:
                        items[row].add(ids[item])
                bits = [np.packbits(hit[a:b]) for a, b in zip(first[:-1], first[1:])]
                bits = [new if old is None else new | np.frombuffer(old, np.uint8)
                        for new, old in zip(bits, before["hit_words"].to_pylist())]
                new = {"n_words": pa.array(np.diff(first), pa.int64()),
                       "n_hit": pa.array([int(np.bitwise_count(x).sum()) for x in bits], pa.int64()),
                       "found_items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                       "hit_words": pa.array([x.tobytes() for x in bits], pa.binary())}
                yield pa.RecordBatch.from_arrays([new.get(name, part.column(name)) for name in part.schema.names], part.schema.names)

    return run
