"""A text quality classifier with learned subword vectors.

Every word and every run of three or four bytes has a vector, found by a hash. A document is the average
of its vectors; a softmax layer turns it into the chance of each label. Training is plain stochastic
gradient descent in numpy on a bounded sample of labelled documents. Both layers are linear, so for
scoring each vector shrinks to one number, its share in the logit.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxsignal.llm.frames import without
from rxsignal.llm.text import NON_SPACE, split_words, text_blocks

BITS = 16
SAMPLE = 3000
STEPS = 12_000
_RUNS = {3: 2654435761, 4: 2246822519}  # length of a run of bytes: odd factor of its hash
_REPEAT = 0  # the vector of a word that repeats the word before it


class Model(NamedTuple):
    shares: np.ndarray  # of each hashed word or run in the logit
    bias: float


def _features(content: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of the texts, kind by kind: ids in order, and where each text's ids begin and end."""
    words = split_words(content, at, NON_SPACE)
    ids = (words.hashes >> np.uint64(64 - BITS)).astype(np.uint16)
    yield ids, words.first
    again = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
    yield np.full(len(again), _REPEAT, np.uint16), np.searchsorted(again, words.first)
    for n, factor in _RUNS.items():
        size = max(len(content) - n + 1, 0)
        key = np.zeros(size, np.uint32)
        for i in range(n):
            key |= content[i:i + size].astype(np.uint32) << np.uint32(8 * i)
        key = (key * np.uint32(factor) >> np.uint32(32 - BITS)).astype(np.uint16)
        inside = np.ones(size, bool)
        for i in range(1, n):  # not over the end of a text
            inside[at[1:][(at[1:] - i >= 0) & (at[1:] - i < size)] - i] = False
        counts = np.append(0, np.cumsum(inside))
        yield key[inside], counts[np.minimum(at, size)]


def _counts(labelled: DataFrame, text: str, label: str) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """For each document: its different feature ids, how often each occurs, and its label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts = [], []
            for _, _, content, at in text_blocks(batch.column(text)):
                kinds = list(_features(content, at))
                for i in range(len(at) - 1):
                    one, n = np.unique(np.concatenate([f[a[i]:a[i + 1]] for f, a in kinds]), return_counts=True)
                    ids.append(one.tobytes())
                    counts.append(n.astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(counts, pa.binary()), batch.column(label)],
                                             ["ids", "counts", "label"])

    rows = labelled.select(text, F.col(label).cast("int").alias(label)).mapInArrow(run, "ids binary, counts binary, label int").toArrow()
    return [(np.frombuffer(i, np.uint16), np.frombuffer(n, np.float32), y) for i, n, y in zip(*(c.to_pylist() for c in rows.columns))]


def train(labelled: DataFrame, text: str = "text", label: str = "label", sample: int = SAMPLE, size: int = 8,
          steps: int = STEPS, rate: float = 0.5, seed: int = 1) -> Model:
    """Learn to tell label 1 from label 0.

    At most `sample` documents are used, chosen by the hash of their text; this bounds what reaches the
    driver. They are gone through in random order until about `steps` steps are done. Rows without a label or without text are left out. Without any row the model scores all texts 0.5.
    """
    usable = labelled.filter(F.col(label).isin(0, 1) & (F.length(text) > 0))
    rows = _counts(usable.orderBy(F.xxhash64(text), text).limit(sample), text, label)
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (1 << BITS, size)).astype(np.float32)
    output, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    for epoch in range(-(-steps // len(rows)) if rows else 0):
        for step, i in enumerate(random.permutation(len(rows)), epoch * len(rows)):
            ids, counts, y = rows[i]
            weights = counts / counts.sum()
            mean = weights @ vectors[ids]
            logits = mean @ output + bias
            chance = np.exp(logits - logits.max())
            error = chance / chance.sum()
            error[y] -= 1
            pace = rate * max(0, 1 - step / steps)
            back = output @ error
            output -= pace * np.outer(mean, error)
            bias -= pace * 0.1 * error
            # Frequent features of a long text have tiny weights; their root keeps the steps useful.
            vectors[ids] -= pace * np.outer(np.sqrt(weights), back)
    return Model(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def score_quality(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add score, the chance of label 1 from 0 to 1, for each whole text; a column of this name is replaced.

    Only the text decides. Null and empty texts get what the model knows without any feature.
    """
    docs = without(docs, "score")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares, bias = sent.value
        for batch in batches:
            scores = [np.zeros(0)]
            for _, _, content, at in text_blocks(batch.column(text)):
                total, count = np.zeros(len(at) - 1), np.zeros(len(at) - 1)
                for ids, ends in _features(content, at):
                    total += np.diff(np.append(0, np.cumsum(shares[ids], dtype=np.float64))[ends])
                    count += np.diff(ends)
                scores.append(1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + bias, -500, 500))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
