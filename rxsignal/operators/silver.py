"""Bronze → silver: the cleaned analysis table, one row per report, raw drug name and raw reaction.

Order matters and is part of the meaning: rows are first filtered for
eligibility, then deduplicated on the *raw* names (so two spellings of one drug
in a report stay two rows), then cleaned, and only then mapped to canonical
drug names through the synonym seed.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxsignal.functions import cleaning as C
from rxsignal.functions.prepared import built_once
from rxsignal.sources.schemas import BRONZE_COLUMNS, SILVER_COLUMNS
from rxsignal.sources.tables import alike_first

DEDUP_KEYS = ["safetyreportid", "drug_name", "reaction_name"]
# Latest load wins; later list positions, then query drug and run id break ties within a load.
DEDUP_ORDER = ["loaded_at", "drug_pos", "reaction_pos", "source_drug", "ingestion_batch_id"]
ELIGIBLE_YEARS = 3
EPOCH_MARK = datetime(1900, 1, 1)


def eligibility_cutoff(as_of: date, years: int = ELIGIBLE_YEARS) -> Column:
    return F.add_months(F.lit(as_of), -12 * years)


@built_once
def _eligible(as_of: date, years: int) -> Column:
    received = C.strict_date(F.col("received_date"))
    # Valid dates sort as their text does; comparing the text lets the scan skip old data.
    earliest = F.date_format(eligibility_cutoff(as_of, years), "yyyyMMdd")
    return (
        (F.col("received_date") >= earliest)
        & F.col("safetyreportid").isNotNull()
        & F.col("drug_name").isNotNull()
        & (received >= eligibility_cutoff(as_of, years))
    )


def filter_eligible(bronze: DataFrame, as_of: date, years: int = ELIGIBLE_YEARS) -> DataFrame:
    """Rows with a report id, a drug name and a valid receipt date on or after ``as_of`` minus ``years``."""
    return bronze.filter(_eligible(as_of, years))


def dedup_order(columns: list[str]) -> list[str]:
    """The columns that decide between rows of one key, most important first.

    Rows tied on ``DEDUP_ORDER`` are normally identical; the remaining columns make the choice
    deterministic when they are not.
    """
    return [*DEDUP_ORDER, *[c for c in columns if c not in DEDUP_KEYS and c not in DEDUP_ORDER]]


@built_once
def _place(order: tuple[str, ...]) -> Column:
    return F.row_number().over(Window.partitionBy(*DEDUP_KEYS).orderBy(*[F.col(c).desc_nulls_last() for c in order]))


def dedup_latest(eligible: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per (report, raw drug, raw reaction): the latest-loaded one, ties broken by :func:`dedup_order`.

    Rows are dealt out by report, which serves for the longer key as well. A report's rows are alike and stay side by
    side, so they compress well on the way and in the table built from them, and only the tasks that they are dealt
    to sort them. ``tasks`` is their number (see :func:`rxsignal.sources.tables.tasks_for`); small loads leave it to Spark.
    """
    by_report = alike_first(eligible).repartition(*([tasks] if tasks else []), "safetyreportid")
    return by_report.withColumn("_rn", _place(tuple(dedup_order(eligible.columns)))).filter("_rn = 1").select(*eligible.columns)


@built_once
def _parsed() -> dict[str, Column]:
    return {
        "_years": C.age_in_years(F.col("patient_onsetage"), F.col("patient_onsetage_unit")),
        "_event": C.strict_date(F.col("event_date")),
        "_report": C.strict_date(F.col("report_date")),
    }


@built_once
def _cleaned(now: datetime) -> list[Column]:
    years, event, report = F.col("_years"), F.col("_event"), F.col("_report")
    return [
        C.event_key(F.col("safetyreportid"), F.col("drug_name"), F.col("reaction_name")).alias("event_id"),
        F.col("safetyreportid").alias("report_id"),
        F.col("report_type"),
        C.flag_or_zero(F.col("serious")).alias("serious"),
        C.flag_or_zero(F.col("seriousness_death")).alias("is_fatal"),
        C.flag_or_zero(F.col("seriousness_hospitalization")).alias("is_hospitalized"),
        C.flag_or_zero(F.col("seriousness_lifethreatening")).alias("is_life_threatening"),
        C.flag_or_zero(F.col("seriousness_disability")).alias("is_disability"),
        C.plausible_age(years).alias("patient_age"),
        C.age_group(years).alias("patient_age_group"),
        C.sex_label(F.col("patient_sex")).alias("patient_sex"),
        C.weight_kg(F.col("patient_weight")).alias("patient_weight_kg"),
        C.upper_trim(F.col("drug_name")).alias("drug_name_raw"),
        C.clean_drug_name(F.col("drug_name")).alias("drug_name_clean"),
        F.col("drug_characterization"),
        C.suspect_flag(F.col("drug_characterization")).alias("is_suspect"),
        F.col("drug_route"),
        C.dose_number(F.col("drug_dose_value")).alias("drug_dosage_value"),
        F.col("drug_dose_unit").alias("drug_dosage_unit"),
        F.col("drug_indication"),
        C.upper_trim(F.col("reaction_name")).alias("reaction_name"),
        F.col("reaction_meddra_pt"), F.col("reaction_meddra_llt"),
        C.outcome_label(F.col("reaction_outcome")).alias("reaction_outcome"),
        event.alias("event_date"),
        report.alias("report_date"),
        C.strict_date(F.col("received_date")).alias("received_date"),
        C.days_between(report, event).alias("days_to_event"),
        F.col("loaded_at"), F.col("source_drug"), F.col("source_date"),
        F.lit(now).cast("timestamp_ntz").alias("built_at"),
    ]


def clean_columns(rows: DataFrame, now: datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """The silver projection of deduplicated bronze rows, plus ``drug_name_clean`` for the synonym join.

    Columns named in ``keep`` are carried through unchanged.
    """
    return rows.withColumns(_parsed()).select(*_cleaned(now), *keep)


def canonical_names(rows: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Adds ``drug_name_raw`` and ``canonical_name`` to rows with a ``drug_name`` as reported."""
    syn = synonyms.select(F.col("drug_name_variant").alias("_clean"), F.col("canonical_name").alias("_canonical"))
    named = rows.withColumns({"drug_name_raw": C.upper_trim(F.col("drug_name")), "_clean": C.clean_drug_name(F.col("drug_name"))})
    canonical = C.canonical_drug(F.col("_canonical"), F.col("_clean"), F.col("drug_name_raw"))
    return named.join(syn, "_clean", "left").withColumn("canonical_name", canonical).drop("_clean", "_canonical")


@built_once
def _canonical() -> list[Column]:
    name = C.canonical_drug(F.col("_canonical"), F.col("drug_name_clean"), F.col("drug_name_raw"))
    return [name.alias(c) if c == "drug_name" else F.col(c) for c in SILVER_COLUMNS]


def canonicalize(cleaned: DataFrame, synonyms: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Canonical ``drug_name``: the synonym of the cleaned name, else the cleaned name, else the raw name.

    ``synonyms`` must be the checked, distinct seed (see ``checked_synonyms``).
    """
    syn = (synonyms.select(F.col("drug_name_variant").alias("drug_name_clean"),
                                      F.col("canonical_name").alias("_canonical")))
    joined = cleaned.join(syn, "drug_name_clean", "left")
    return joined.select(*_canonical(), *keep)


@built_once
def _bronze() -> list[Column]:
    return [F.col(c) for c in BRONZE_COLUMNS]


def build_silver(bronze: DataFrame, synonyms: DataFrame, as_of: date, now: datetime, tasks: int | None = None) -> DataFrame:
    """Full rebuild of silver from bronze rows and the checked synonym seed. ``tasks`` is as for :func:`dedup_latest`."""
    latest = dedup_latest(filter_eligible(bronze.select(*_bronze()), as_of), tasks)
    return canonicalize(clean_columns(latest, now), synonyms)


def high_water_mark(silver: DataFrame | None) -> datetime:
    """Greatest ``loaded_at`` in silver, or 1900-01-01 when silver is empty or absent."""
    if silver is None:
        return EPOCH_MARK
    # Each task sends its greatest value, so this takes no shuffle.
    row = silver.select("loaded_at").orderBy(F.col("loaded_at").desc_nulls_last()).first()
    return EPOCH_MARK if row is None or row["loaded_at"] is None else row["loaded_at"]


def select_increment(bronze: DataFrame, mark: datetime) -> DataFrame:
    """Bronze rows loaded strictly after the mark, unchanged (repeats kept)."""
    return bronze.filter(F.col("loaded_at") > F.lit(mark).cast("timestamp_ntz"))
