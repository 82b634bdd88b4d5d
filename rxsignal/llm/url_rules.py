"""Allow and block rules for web addresses.

A rule is a host and the start of a path, such as example.org/es/. It fits addresses on that host and its
subdomains. Every rule that could fit an address is looked up in a blocked Bloom filter of the listed
rules, which drops nearly all; an exact join with the list settles the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsignal.llm.frames import without
from rxsignal.llm.text import mix

FILTER_BLOCKS = 1 << 12  # of 512 bits; more rules than this suits pass more addresses on, with the same result
_PROBES = 6
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII in lower case) and path of an address; both empty if it is null or has no "://"."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _UPPER.lower()),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def rules_table(spark: SparkSession, rules: dict[str, str]) -> DataFrame:
    """Rules by their text, such as {"example.org/es/": "block"}, as a table."""
    return spark.createDataFrame(list(rules.items()), "rule string, verdict string")


def _probes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, the words of its block that the probes look at, and the bits there."""
    h = mix(hashes.astype(np.uint64))
    block = (h >> np.uint64(32)) % np.uint64(FILTER_BLOCKS) * np.uint64(8)
    bits = np.stack([mix(h + np.uint64(i)) >> np.uint64(55) for i in range(_PROBES)], 1)
    return (block[:, None] + (bits >> np.uint64(6))).astype(np.int64), np.uint64(1) << (bits & np.uint64(63))


def _bloom_filter(rules: DataFrame) -> np.ndarray:
    """The filter's words. Tasks set the bits of their rules; at most FILTER_BLOCKS * 8 words reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(FILTER_BLOCKS * 8, np.uint64)
        for batch in batches:
            at, bits = _probes(batch.column(0).to_numpy())
            np.bitwise_or.at(words, at.ravel(), bits.ravel())
        used = np.flatnonzero(words)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(words[used].view(np.int64))], ["word", "bits"])

    rows = rules.select(F.xxhash64("rule")).mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits")).collect()
    words = np.zeros(FILTER_BLOCKS * 8, np.int64)
    for at, bits in rows:
        words[at] = bits
    return words.view(np.uint64)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Add host, path, rule (the longest that fits, else null) and verdict (the rule's, else `default`).

    `rules` has the columns rule and verdict; a rule without a slash has no path and fits every path. Of
    two verdicts for one rule the alphabetically later holds. Null addresses and those without a host fit
    no rule. Columns named like a result are replaced. Rows stay as they are, repeated ones too.
    """
    pages = without(pages, "host", "path", "rule", "verdict")
    host, path = host_and_path(F.col(url))
    pages = pages.withColumns({"host": host, "path": path})
    rules = rules.filter("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    start = F.length("rule") - F.length(F.substring_index("rule", "/", 1))
    lengths = [r[0] for r in rules.select(start).distinct().collect()]  # no more than an address can be long
    words = pages.sparkSession.sparkContext.broadcast(_bloom_filter(rules))

    @F.arrow_udf("array<boolean>")
    def maybe_listed(hashes: pa.Array) -> pa.Array:
        at, bits = _probes(hashes.flatten().to_numpy())
        listed = ((words.value[at] & bits) == bits).all(1)
        ends = np.append(0, np.cumsum(hashes.value_lengths().to_numpy()))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(listed))

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.lit(lengths).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(suffixes, lambda h: F.transform(starts, lambda n: F.concat(h, F.substring(F.col("path"), F.lit(1), n)))))
    addresses = pages.filter("host <> ''").select("host", "path").distinct().withColumn("keys", keys)
    possible = addresses.withColumn("listed", maybe_listed(F.transform("keys", lambda k: F.xxhash64(k)))).select(
        "host", "path", F.explode(F.filter(F.arrays_zip("keys", "listed"), lambda k: k["listed"])).alias("key"))
    found = possible.select("host", "path", F.col("key.keys").alias("rule")).join(rules, "rule").groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best"))
    return pages.join(found, ["host", "path"], "left").select(
        *[pages[f"`{c}`"] for c in pages.columns], F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
