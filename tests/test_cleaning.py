"""Column rules on small hand-built rows, including the awkward cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rxsignal.functions import cleaning as C
from rxsignal.operators.silver import canonical_names


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_drug_name_cleaning_and_canonical_names(spark):
    cases = [
        ("Aspirin 81mg EC tablet", "ASPIRIN"),
        ("Tylenol (acetaminophen)", "TYLENOL"),
        ("metformin HCl ER 500 MG", "METFORMIN HCL"),
        ("oral", ""),
        ("Hydrocortisone 1%", "HYDROCORTISONE 1"),
        ("Metformin extended-release", "METFORMIN EXTENDED RELEASE"),
        ("81", "81"),
        ("  Velmide\t5 MG  ", "VELMIDE"),
    ]
    got = _one(spark, [(a,) for a, _ in cases], "n string", C.clean_drug_name(F.col("n")))
    assert got == [b for _, b in cases]
    syn = spark.createDataFrame([("TYLENOL", "ACETAMINOPHEN"), ("METFORMIN HCL", "METFORMIN")],
                                "drug_name_variant string, canonical_name string")
    named = canonical_names(spark.createDataFrame([(a,) for a, _ in cases], "drug_name string"), syn)
    assert {r["drug_name"]: r["drug_name_raw"] for r in named.collect()}["  Velmide\t5 MG  "] == "VELMIDE\t5 MG"
    canon = {r["drug_name"]: r["canonical_name"] for r in named.collect()}
    assert canon["Tylenol (acetaminophen)"] == "ACETAMINOPHEN"
    assert canon["metformin HCl ER 500 MG"] == "METFORMIN"
    assert canon["oral"] == "ORAL"
    assert canon["81"] == "81"


def test_age_conversion_and_groups(spark):
    cases = [
        (6, 800, 60.0, "60+"), (18, 801, 18.0, "19-40"), (40, None, 40.0, "41-60"), (18, 802, 1.5, "0-18"),
        (10, 804, 0.0, "0-18"), (0, 801, None, "Unknown"), (20, 800, None, "Unknown"), (30, 999, None, "Unknown"),
        (None, 801, None, "Unknown"), (7, 802, 0.6, "0-18"),
    ]
    df = spark.createDataFrame([(a, u) for a, u, _, _ in cases], "a int, u int")
    y = C.age_in_years(F.col("a"), F.col("u"))
    got = df.select(C.plausible_age(y).alias("age"), C.age_group(y).alias("grp")).collect()
    assert [(r["age"], r["grp"]) for r in got] == [(e, g) for _, _, e, g in cases]


def test_labels_flags_and_measures(spark):
    df = spark.createDataFrame([(1, 1, 1, "0.12345"), (2, 5, 2, "n/a"), (9, None, None, "1,000"), (None, 7, 3, "")],
                               "sex int, outcome int, role int, dose string")
    rows = df.select(C.sex_label(F.col("sex")), C.outcome_label(F.col("outcome")), C.suspect_flag(F.col("role")),
                     C.dose_number(F.col("dose")), C.flag_or_zero(F.col("role"))).collect()
    assert [tuple(r) for r in rows] == [
        ("Male", "Fatal", 1, Decimal("0.1235"), 1),
        ("Female", "Congenital Anomaly", 0, None, 2),
        ("Unknown", "Other", 0, None, 0),
        ("Unknown", "Other", 0, None, 3),
    ]


def test_strict_dates(spark):
    texts = ["20240115", "20250230", "202401", "", None, "2024011a", "20241301", " 20240115"]
    got = _one(spark, [(t,) for t in texts], "d string", C.strict_date(F.col("d")))
    assert got == [dt.date(2024, 1, 15), None, None, None, None, None, None, None]


def test_event_key_uses_raw_values_and_placeholder(spark):
    df = spark.createDataFrame([("1", " aspirin", None), ("1", " aspirin", "NO_REACTION")], "r string, d string, x string")
    keys = _one(spark, [tuple(r) for r in df.collect()], "r string, d string, x string",
                C.event_key(F.col("r"), F.col("d"), F.col("x")))
    import hashlib
    assert keys[0] == hashlib.md5("1|| aspirin||NO_REACTION".encode()).hexdigest()


def test_strip_all_whitespace(spark):
    texts = ["  a b \t", " x ", "   ", "\n", None, "y"]
    got = _one(spark, [(t,) for t in texts], "s string", C.strip_all_whitespace(F.col("s")))
    assert got == ["a b", "x", None, None, None, "y"]
