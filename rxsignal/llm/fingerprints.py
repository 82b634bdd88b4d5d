"""Merkle-tree fingerprints of documents.

A text is a tree of sections (parted by blank lines), paragraphs (lines) and runs of a few words. A run ends at
words that their own hash picks out, so a word put in changes one run and not all after it. Equal roots mean
equal texts; comparing the leaves shows how much two texts share, and aligning the branches where they differ. A
fingerprint is a string: the root, a colon, then the leaves, with "." after a paragraph's and ";" after a
section's last.
"""

from __future__ import annotations

import re
from base64 import b64encode
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.ml.feature import Bucketizer

from rxsignal.llm.frames import text_bytes, without

LEAF_WORDS = 8  # on average
LEAF_CHARS = 8  # of the fingerprint
BUCKET_BYTES = 4 << 20
_WORD = re.compile(r"\s*\S+|\s+")


def _hash(data: bytes, size: int) -> bytes:
    return blake2b(data, digest_size=size).digest()


def _runs(line: str) -> list[bytes]:
    runs, words = [], []
    for word in _WORD.findall(line):
        data = word.encode("utf-8", "surrogatepass")
        words.append(data)
        if crc32(data) % LEAF_WORDS == 0:
            runs.append(b"".join(words))
            words = []
    return [*runs, b"".join(words)] if words else runs


def fingerprint(text: str | None) -> str:
    """The fingerprint of a whole text. Null counts as empty."""
    sections, paragraphs, roots, branches = [], [], [], []
    for line in [*(text or "").split("\n"), None]:
        if line is not None:
            leaves = [_hash(run, 6) for run in _runs(line)]
            joined = b"".join(leaves)
            branches.append(_hash(joined, 16))
            paragraphs.append(b64encode(joined).decode())
        if not line and branches:  # a blank line ends a section
            roots.append(_hash(b"".join(branches), 16))
            sections.append(".".join(paragraphs))
            paragraphs, branches = [], []
    return f"{_hash(b''.join(roots), 16).hex()}:{';'.join(sections)}"


def _leaves(print_: str) -> list[str]:
    joined = print_.partition(":")[2].replace(".", "").replace(";", "")
    return [joined[i:i + LEAF_CHARS] for i in range(0, len(joined), LEAF_CHARS)]


def likeness(one: str, other: str) -> float:
    """Share of leaves that two fingerprints have in common, 0 to 1; 1 only for equal roots or equal leaves."""
    if one.partition(":")[0] == other.partition(":")[0]:
        return 1.0
    a, b = _leaves(one), _leaves(other)
    return 2 * (Counter(a) & Counter(b)).total() / (len(a) + len(b))


def differing_paragraphs(one: str, other: str) -> list[tuple[int, int]]:
    """Where an edit took place: section and paragraph numbers in `other`, from 0, of what was changed or added, and of
    what follows a removed part. The branches are aligned, so unchanged parts that have moved along don't count."""
    a, b = ([(section, paragraph, (leaves, paragraph == 0)) for section, joined in enumerate(print_.partition(":")[2].split(";"))
             for paragraph, leaves in enumerate(joined.split("."))] for print_ in (one, other))
    changes = SequenceMatcher(None, [x[2] for x in a], [x[2] for x in b], autojunk=False).get_opcodes()
    places = [*[x[:2] for x in b], (b[-1][0], b[-1][1] + 1)]
    return [places[i] for kind, _, _, low, high in changes if kind != "equal" for i in range(low, max(high, low + 1))]


def add_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the column fingerprint, replacing one of that name."""
    docs = without(docs, "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(x.as_py()) for x in batch.column(text)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, prints], [*batch.schema.names, "fingerprint"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("fingerprint", T.StringType())]))


def edit_sensitivity(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text and an edited version of it, and tell how alike they and its neighbour are.

    The edited text ends in the start of the next document's text, in place of its own last third. The
    next document is that of the next lower id, and for the lowest the one of the highest; rows of equal
    ids follow in order of their texts' hashes, rows without an id come last. Null texts are empty. An empty
    table gives no rows.
    Returns doc_id, n_chars, edited_text, fingerprint, edited_fingerprint, near_edited and near_next.

    Documents are dealt into buckets of consecutive ids, so each text moves once; a copy of each bucket's
    first document goes to the bucket before, whose last document needs it.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rank = F.coalesce("doc_id", F.lit(-2**63))
    number = max(1, -(-text_bytes(docs, text) // BUCKET_BYTES))
    cuts = rows.agg(F.percentile_approx("doc_id", [i / number for i in range(1, number)] or [0.5], 10 * number)).first()[0] or []
    splits = [-float("inf"), *sorted({float(c) for c in cuts or [0]}), float("inf")]
    rows = rows.withColumn("rank", rank).withColumn("at", F.col("rank").cast("double"))
    rows = Bucketizer(splits=splits, inputCol="at", outputCol="bucket").transform(rows).withColumn("bucket", F.col("bucket").cast("int"))
    heads = {r["bucket"]: r["head"] for r in rows.groupBy("bucket").agg(F.max("rank").alias("head")).collect()}  # a row a bucket
    order = sorted(heads, reverse=True)
    before = dict(zip(order, [order[-1], *order[:-1]] if order else []))
    target = F.element_at(F.lit([before.get(i, 0) for i in range(len(splits))]), F.col("bucket") + 1)
    own = F.struct(F.col("bucket"), F.lit(False).alias("copy"))
    places = F.when(F.col("rank").isin(list(heads.values())), F.array(own, F.struct(target.alias("bucket"), F.lit(True).alias("copy")))
                    ).otherwise(F.array(own))
    dealt = (rows.select("doc_id", "text", "rank", F.explode(places).alias("place")).select("doc_id", "text", "rank", "place.*")
             .repartition(len(splits), "bucket")
             .sortWithinPartitions("bucket", "copy", F.desc("rank"), F.xxhash64("text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        last = None  # id, text and fingerprint of the document that waits for its next one
        for batch in batches:
            out = []
            for key, text, copy in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "copy"))):
                if copy and last is None:
                    continue
                own = fingerprint(text)
                if last is not None:
                    id_, mine, print_ = last
                    n = len(mine) // 3
                    edited = mine[:len(mine) - n] + text[:n]
                    changed = fingerprint(edited)
                    out.append((id_, len(mine), edited, print_, changed, likeness(print_, changed), likeness(print_, own)))
                last = None if copy else (key, text, own)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*out) if out else [[]] * 7, [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()])], names)

    return dealt.mapInArrow(run, "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
                                 "near_edited double, near_next double")
