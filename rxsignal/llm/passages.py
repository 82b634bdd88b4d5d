"""Removal of passages that occur more than once in a corpus.

Every window of `window` consecutive words gets a Rabin-Karp hash. Documents are dealt into chunks of
bounded size; each chunk sends every distinct hash once, packed by hash range, to where that range is
counted. So a passage that a third of all documents share costs one entry for each chunk, not one for
each document. Hashes that several chunks sent go back to those chunks, where overlapping repeated
windows merge into maximal stretches and are cut out of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxsignal.llm.frames import text_bytes, without
from rxsignal.llm.text import NON_SPACE, covered, split_words, text_blocks, window_hashes

CHUNK_BYTES = 8 << 20
_RESULT = ("n_words", "n_removed", "kept_text")


def _packed(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Values of each group as bytes; groups must be in order."""
    keys, at = np.unique(groups, return_index=True)
    return keys, [part.tobytes() for part in np.split(values, at[1:])] if len(keys) else []


def remove_repeated_passages(docs: DataFrame, window: int = 35, text: str = "text") -> DataFrame:
    """Cut every word that lies in a window of words which also starts somewhere else, in any document.

    Adds n_words, n_removed and kept_text (the text without the removed words and the white space after
    them), replacing columns of these names. Words are runs of anything but white space, compared
    unchanged. Windows are judged on the input, so all copies of a passage go. Null and empty texts have no words and
    keep an empty text; texts shorter than the window stay whole. Repeated rows are repeats of each
    other, whatever their ids. Windows are told apart by 64-bit hashes.
    """
    docs = without(docs, *_RESULT)
    chunk = "chunk"
    while chunk in {c.lower() for c in docs.columns}:
        chunk += "_"
    chunks = max(1, -(-text_bytes(docs, text) // CHUNK_BYTES))
    dealt = docs.withColumn(chunk, F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns if c != text],
                                                     F.substring(F.col(text), 1, 64)), F.lit(chunks)).cast("int"))

    columns = docs.columns

    def hashes_of(column: pa.ChunkedArray) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64)] + [
            window_hashes(split_words(content, at, NON_SPACE), window)[0] for _, _, content, at in text_blocks(column)])

    def send(rows: pa.Table) -> pa.Table:
        found = np.unique(hashes_of(rows[text]))
        shares = ((found >> np.uint64(32)) * np.uint64(chunks) >> np.uint64(32)).astype(np.int32)
        keys, packed = _packed(shares, found)
        sender = np.full(len(keys), rows[chunk][0].as_py(), np.int32)
        return pa.table({"share": pa.array(keys, pa.int32()), "sender": sender, "hashes": pa.array(packed, pa.binary())})

    def count(rows: pa.Table) -> pa.Table:
        packed = [np.frombuffer(x.as_py(), np.uint64) for x in rows["hashes"]]
        found = np.concatenate(packed)
        sender = np.repeat(rows["sender"].to_numpy(), [len(x) for x in packed])
        order = np.argsort(found, kind="stable")
        found, sender = found[order], sender[order]
        same = found[1:] == found[:-1]
        repeated = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        found, sender = found[repeated], sender[repeated]
        order = np.argsort(sender, kind="stable")
        keys, packed = _packed(sender[order], found[order])
        return pa.table({chunk: pa.array(keys, pa.int32()), "repeated": pa.array(packed, pa.binary())})

    schema = T.StructType([f for f in docs.schema.fields] + [
        T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])

    def cut(rows: pa.Table, replies: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.table({f: pa.array([], rows.schema.field(f).type) for f in columns} | {
                "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()), "kept_text": pa.array([], pa.string())})
        own = np.sort(hashes_of(rows[text]))
        elsewhere = [np.frombuffer(x.as_py(), np.uint64) for x in replies["repeated"]]
        repeated = np.unique(np.concatenate([own[1:][own[1:] == own[:-1]], *elsewhere]))
        del own
        total, removed, kept = [], [], []
        for _, _, content, at in text_blocks(rows[text]):
            words = split_words(content, at, NON_SPACE)
            found, first = window_hashes(words, window)
            place = np.searchsorted(repeated, found)
            hit = place < len(repeated)
            hit[hit] = repeated[place[hit]] == found[hit]
            gone = covered(len(words.starts), first[hit], window)
            sums = np.concatenate([[0], np.cumsum(gone)])
            total.append(np.diff(words.first))
            removed.append(np.diff(sums[words.first]))
            # A removed word goes with the white space up to the next word or the end of its text.
            until = np.append(words.starts[1:], len(content))
            ends_text = words.first[1:][np.diff(words.first) > 0] - 1
            until[ends_text] = at[1:][np.diff(words.first) > 0]
            steps = np.zeros(len(content) + 1, np.int8)
            steps[words.starts[gone]] += 1
            np.subtract.at(steps, until[gone], 1)
            keep = np.cumsum(steps[:-1], dtype=np.int8) == 0
            ends = np.concatenate([[0], np.cumsum(keep)])[at]
            left = content[keep].tobytes()
            kept += [left[a:b] for a, b in zip(ends[:-1], ends[1:])]
        out = rows.drop_columns([chunk])
        return (out.append_column("n_words", pa.array(np.concatenate(total), pa.int64()))
                .append_column("n_removed", pa.array(np.concatenate(removed), pa.int64()))
                .append_column("kept_text", pa.array(kept, pa.binary()).cast(pa.string())))

    sent = dealt.groupBy(chunk).applyInArrow(send, "share int, sender int, hashes binary")
    replies = sent.groupBy("share").applyInArrow(count, f"`{chunk}` int, repeated binary")
    return dealt.groupBy(chunk).cogroup(replies.groupBy(chunk)).applyInArrow(cut, schema)
