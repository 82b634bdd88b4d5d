"""Seed tables: drug-name synonyms, the monitored drug cohort and known positive controls.

Seeds are small reference tables maintained by hand. They are read with fixed
schemas and checked before use: a spelling that maps to two canonical names
would silently duplicate rows in the synonym join, so such a table is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsignal.sources.schemas import DRUG_SYNONYMS, MONITORED_DRUGS, POSITIVE_CONTROLS

SEED_KEYS = {
    "drug_synonyms": ["drug_name_variant"],
    "monitored_drugs": ["drug_name"],
    "positive_controls": ["drug_name", "reaction_name"],
}
SEED_SCHEMAS = {
    "drug_synonyms": DRUG_SYNONYMS,
    "monitored_drugs": MONITORED_DRUGS,
    "positive_controls": POSITIVE_CONTROLS,
}


class SeedError(ValueError):
    """A seed table breaks its rules (conflicting synonym)."""


def load_seed_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a seed kept as CSV with a header row, using the seed's fixed schema."""
    return spark.read.schema(SEED_SCHEMAS[name]).option("header", True).csv(path)


def synonym_conflicts(synonyms: DataFrame) -> DataFrame:
    """Spellings that map to more than one canonical name."""
    return (synonyms.groupBy("drug_name_variant")
            .agg(F.count_distinct("canonical_name").alias("canonical_names"))
            .filter(F.col("canonical_names") > 1))


def checked_synonyms(synonyms: DataFrame) -> DataFrame:
    """Distinct synonym rows, after failing on a conflicting spelling."""
    distinct = synonyms.select("drug_name_variant", "canonical_name").dropDuplicates()
    stats = distinct.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("drug_name_variant").alias("variants"),
    ).first()
    if stats["rows"] != stats["variants"]:
        bad = [r["drug_name_variant"] for r in synonym_conflicts(distinct).limit(10).collect()]
        raise SeedError(f"drug_synonyms maps one spelling to two canonical names: {bad}")
    return distinct


def seed_summary(synonyms: DataFrame, monitored: DataFrame, controls: DataFrame) -> DataFrame:
    """One row per seed: rows after dropping exact repeats and the count of distinct keys.

    Fails when the synonym table maps one spelling to two canonical names.
    """
    checked_synonyms(synonyms)
    parts = []
    for name, df in (("drug_synonyms", synonyms), ("monitored_drugs", monitored), ("positive_controls", controls)):
        keys = SEED_KEYS[name]
        parts.append(df.dropDuplicates().agg(
            F.lit(name).alias("seed"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(*keys).alias("distinct_keys"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
