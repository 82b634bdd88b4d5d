"""Streaming ingest and streaming upsert, each equal to its batch twin.

``stream_bronze`` reads landed page files as a stream. Streaming deduplication
on (query drug, window end, body hash) keeps every distinct page to exactly one
appearance across restarts (the keys live in the checkpointed state store), and
each micro-batch is flattened, validated, stamped and appended. A micro-batch's
run id is derived from the checkpoint and batch id, so a batch replayed after a
failure recognises its own rows and is not appended twice.

``stream_silver`` reads bronze files as a stream. Each micro-batch is cleaned as
the batch build does and stored as an increment beside silver's base. Reading keeps,
per ``event_id``, the row that ranks highest in the dedup order (latest load first).
Because each row's rank is stored with it, a replayed or late file can never undo a newer
value; Spark's own streaming ``dropDuplicates`` would keep the *first* row instead.

``stream_alerts`` raises one alert per report and drug. Which alerts were raised is kept in the checkpointed
state, and the file sink lists each micro-batch's files once, so neither a restart nor a replayed batch raises
an alert again.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxsignal.operators import ingest
from rxsignal.operators.marts import restrict_to_cohort
from rxsignal.operators.silver import canonical_names, canonicalize, clean_columns, dedup_latest, dedup_order, filter_eligible
from rxsignal.sources.runs import append_attempt
from rxsignal.sources.bronze import append_bronze, read_bronze
from rxsignal.sources.layers import add_increment, compact, read_layers
from rxsignal.sources.schemas import BRONZE_COLUMNS, BRONZE_REPORTS, REPORT_PAGES, SILVER_COLUMNS

RANK = "_dedup_rank"  # the columns of the dedup order that silver changes or lacks
# Columns of the dedup order that silver keeps unchanged, by their name in bronze.
KEPT = {c: c for c in ("report_type", "drug_characterization", "drug_route", "drug_indication", "reaction_meddra_pt",
                       "reaction_meddra_llt", "loaded_at", "source_drug", "source_date")} | {"drug_dose_unit": "drug_dosage_unit"}
NEWEST = tuple(KEPT.get(c, f"{RANK}.{c}") for c in dedup_order(BRONZE_COLUMNS))


def batch_run_id(checkpoint: str, batch_id: int) -> str:
    return str(uuid.uuid5(uuid.NAMESPACE_URL, f"{checkpoint}#{batch_id}"))


def stream_bronze(spark: SparkSession, landing: str, bronze_table: str, checkpoint: str,
                  quarantine_table: str | None = None, clock=None, max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Start the streaming ingest of page files under ``landing`` into bronze."""
    clock = clock or (lambda: datetime.utcnow())
    reader = spark.readStream.schema(REPORT_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.parquet(landing).withColumn("_body_hash", F.sha2(F.col("body"), 256))
    distinct = pages.dropDuplicates(["query_drug", "window_end", "_body_hash"]).drop("_body_hash")

    def load(batch: DataFrame, batch_id: int) -> None:
        run_id = batch_run_id(checkpoint, batch_id)
        existing = read_bronze(spark, bronze_table)
        if existing is not None and not (ingest.within_windows(existing, batch)
                                         .filter(F.col("ingestion_batch_id") == run_id).isEmpty()):
            return  # this micro-batch was committed before a restart
        now = clock()
        validated = ingest.validate_rows(ingest.flatten_reports(batch)).persist()
        try:
            passed, failed = ingest.split_validated(validated)
            if quarantine_table:  # before bronze, which marks the batch as done
                append_attempt(ingest.quarantine_rows(failed, run_id, now), ingest.handled_pairs(batch, run_id),
                               quarantine_table, "ingestion_batch_id")
            append_bronze(ingest.stamp_lineage(passed, run_id, now).select(*BRONZE_COLUMNS), bronze_table)
        finally:
            validated.unpersist()

    writer = distinct.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_silver(spark: SparkSession, bronze_source: str, silver_table: str, checkpoint: str,
                  synonyms: DataFrame, as_of: date, now: datetime, max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Start the streaming upsert of silver from bronze files under ``bronze_source``."""
    reader = spark.readStream.schema(BRONZE_REPORTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    bronze = reader.parquet(bronze_source)

    def merge(batch: DataFrame, batch_id: int) -> None:
        add_increment(ranked_silver(batch, synonyms, as_of, now), silver_table, batch_id)

    writer = bronze.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def death_alerts(rows: DataFrame, synonyms: DataFrame, monitored: DataFrame) -> DataFrame:
    """(report_id, drug_name) of the bronze rows that tell of a death with a monitored drug as suspect; repeats stay."""
    fatal = rows.filter("seriousness_death = 1 and drug_characterization = 1 and drug_name is not null")
    named = canonical_names(fatal.select(F.col("safetyreportid").alias("report_id"), "drug_name"), synonyms)
    return restrict_to_cohort(named.select("report_id", F.col("canonical_name").alias("drug_name")), monitored).select("report_id", "drug_name")


def stream_alerts(spark: SparkSession, bronze_source: str, alerts_table: str, checkpoint: str, synonyms: DataFrame,
                  monitored: DataFrame, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start raising alerts for deaths from bronze files under ``bronze_source``: (report_id, drug_name, alerted_at).

    The state holds the report and drug of every alert for good, as a follow-up may come at any time. Read the
    table with ``spark.read.parquet``, which returns the files of finished micro-batches only.
    """
    reader = spark.readStream.schema(BRONZE_REPORTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    alerts = death_alerts(reader.parquet(bronze_source), synonyms, monitored).dropDuplicates(["report_id", "drug_name"])
    writer = (alerts.withColumn("alerted_at", F.current_timestamp().cast("timestamp_ntz"))
              .writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(alerts_table)


def ranked_silver(rows: DataFrame, synonyms: DataFrame, as_of: date, now: datetime) -> DataFrame:
    """Silver rows of a bronze slice plus what else their dedup rank takes, for rank-aware merging."""
    latest = dedup_latest(filter_eligible(rows.select(*BRONZE_COLUMNS), as_of))
    keyed = latest.withColumn(RANK, F.struct(*[c for c in dedup_order(latest.columns) if c not in KEPT]))
    return canonicalize(clean_columns(keyed, now, keep=(RANK,)), synonyms, keep=(RANK,))


def read_stream_silver(spark: SparkSession, silver_table: str) -> DataFrame | None:
    """The streamed silver table in the silver columns (the stored rank dropped)."""
    df = read_layers(spark, silver_table, "event_id", "report_id", NEWEST)
    return None if df is None else df.select(*SILVER_COLUMNS)


def compact_stream_silver(spark: SparkSession, silver_table: str) -> None:
    """Fold the stored micro-batches into a new base; run it while the stream is stopped."""
    compact(spark, silver_table, "event_id", "report_id", NEWEST)
