"""Fixed schemas. Tables are always read and written with these; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


REPORT_PAGES = _struct([
    ("page_id", L), ("query_drug", S), ("window_start", S), ("window_end", S),
    ("landed_at", TS), ("body", S),
])

# Flat rows as stored in bronze, in storage order. drug_pos and reaction_pos are the
# entry positions in the report's lists; they break ties between rows of one load.
BRONZE_REPORTS = _struct([
    ("safetyreportid", S), ("report_type", S),
    ("serious", I), ("seriousness_death", I), ("seriousness_hospitalization", I),
    ("seriousness_lifethreatening", I), ("seriousness_disability", I),
    ("patient_onsetage", I), ("patient_onsetage_unit", I), ("patient_sex", I),
    ("patient_weight", T.DecimalType(10, 2)),
    ("drug_name", S), ("drug_characterization", I), ("drug_route", S),
    ("drug_dose_value", S), ("drug_dose_unit", S), ("drug_indication", S),
    ("reaction_name", S), ("reaction_outcome", I), ("reaction_meddra_pt", S), ("reaction_meddra_llt", S),
    ("event_date", S), ("report_date", S), ("received_date", S),
    ("loaded_at", TS), ("source_drug", S), ("ingestion_batch_id", S), ("source_date", S),
    ("drug_pos", I), ("reaction_pos", I),
])
BRONZE_COLUMNS = BRONZE_REPORTS.fieldNames()

DRUG_SYNONYMS = _struct([("drug_name_variant", S), ("canonical_name", S)])
MONITORED_DRUGS = _struct([("drug_name", S)])
POSITIVE_CONTROLS = _struct([
    ("drug_name", S), ("reaction_name", S), ("expected_signal", T.BooleanType()), ("source", S),
])

# Rows that failed validation, and what each run did for a query drug and window end.
QUARANTINE = _struct([
    ("page_id", L), ("report_pos", I), ("drug_pos", I), ("reaction_pos", I), ("safetyreportid", S),
    ("errors", T.ArrayType(S)), ("source_drug", S), ("ingestion_batch_id", S), ("quarantined_at", TS), ("source_date", S),
])
LOAD_AUDIT = _struct([
    ("source_drug", S), ("source_date", S), ("ingestion_batch_id", S), ("skipped", T.BooleanType()),
    ("reports", L), ("flattened", L), ("loaded", L), ("failed", L), ("audited_at", TS),
])

SILVER_COLUMNS = [
    "event_id", "report_id", "report_type", "serious", "is_fatal", "is_hospitalized",
    "is_life_threatening", "is_disability", "patient_age", "patient_age_group", "patient_sex",
    "patient_weight_kg", "drug_name_raw", "drug_characterization", "is_suspect", "drug_route",
    "drug_dosage_value", "drug_dosage_unit", "drug_indication", "reaction_name", "reaction_meddra_pt",
    "reaction_meddra_llt", "reaction_outcome", "event_date", "report_date", "received_date",
    "days_to_event", "loaded_at", "source_drug", "source_date", "built_at", "drug_name",
]

# What differs between the rows of one report: first what each drug brings, then what each reaction does.
DRUG_COLUMNS = ["drug_characterization", "is_suspect", "drug_route", "drug_dose_value", "drug_dose_unit", "drug_dosage_value",
                "drug_dosage_unit", "drug_indication", "drug_pos", "drug_name", "drug_name_raw"]
REACTION_COLUMNS = ["reaction_outcome", "reaction_pos", "reaction_name", "reaction_meddra_pt", "reaction_meddra_llt", "event_id"]

TABLE_SCHEMAS = {
    "report_pages": REPORT_PAGES,
    "bronze_reports": BRONZE_REPORTS,
    "drug_synonyms": DRUG_SYNONYMS,
    "monitored_drugs": MONITORED_DRUGS,
    "positive_controls": POSITIVE_CONTROLS,
}


def same_columns(actual: T.StructType, expected: T.StructType) -> bool:
    """True when names and types match in order (nullability ignored)."""
    a = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    e = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    return a == e
