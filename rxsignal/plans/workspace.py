"""A folder of input tables plus the run settings, with silver and result tables materialized once.

Silver is the one table every result depends on, so it is built once per input
folder and settings, written below ``spark.checkpoint.dir`` and read back by
every job of the process (this also cuts the lineage). Result tables are
published as versioned folders the same way.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from dataclasses import dataclass, field
from functools import cached_property
from datetime import date, datetime
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsignal.operators import marts, quality, signals
from rxsignal.operators.silver import build_silver
from rxsignal.sources.seeds import checked_synonyms
from rxsignal.sources.tables import publish, read_input, tasks_for, work_root

# Logical time of the scheduled run. Jobs never read the clock, so a rerun with the
# same settings reproduces its output, build-time columns included.
DEFAULT_AS_OF = date(2026, 7, 1)
DEFAULT_RUN_TIME = datetime(2026, 7, 3, 12, 0, 0)


def run_id_for(now: datetime) -> str:
    """A run id derived from the run's logical time, so reruns of one run share it."""
    return str(uuid.uuid5(uuid.NAMESPACE_URL, f"rxsignal-run/{now.isoformat()}"))


@dataclass(frozen=True)
class RunSettings:
    as_of: date = DEFAULT_AS_OF
    now: datetime = DEFAULT_RUN_TIME
    run_id: str = field(default_factory=lambda: run_id_for(DEFAULT_RUN_TIME))


# What the materialized tables are built from.
STORED_INPUTS = ("bronze_reports", "drug_synonyms", "monitored_drugs", "positive_controls")

_LOCK = threading.Lock()
_MATERIALIZED: dict[tuple, str] = {}


class Workspace:
    """Input tables of one folder, and the tables derived from them under the shared work folder."""

    def __init__(self, spark: SparkSession, folder: str, settings: RunSettings | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.settings = settings or RunSettings()
        digest = hashlib.sha1(self.folder.encode()).hexdigest()[:12]
        self.root = f"{work_root(spark)}/rxsignal/{digest}"

    # inputs
    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.folder, name)

    def bronze(self) -> DataFrame:
        return self.table("bronze_reports")

    def pages(self) -> DataFrame:
        return self.table("report_pages")

    def synonyms(self) -> DataFrame:
        return checked_synonyms(self.table("drug_synonyms"))

    def monitored(self) -> DataFrame:
        return self.table("monitored_drugs")

    def controls(self) -> DataFrame:
        return self.table("positive_controls")

    @cached_property
    def input_state(self) -> tuple:
        """Number, total size and newest time of the inputs' files, so that a replaced table is noticed."""
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load([f"{self.folder}/{name}.parquet" for name in STORED_INPUTS])
                 .select("path", "length", "modificationTime"))
        return tuple(files.agg(F.count("*"), F.sum("length"), F.max("modificationTime"),
                               F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())

    # materialized tables
    def materialized(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build ``name`` once per state of the inputs and settings, publish it, and read the published version."""
        s = self.settings
        key = (self.root, self.input_state, name, s.as_of, s.now, s.run_id)
        with _LOCK:
            path = _MATERIALIZED.get(key)
        if path is None:
            path = publish(build(), f"{self.root}/{name}")
            with _LOCK:
                _MATERIALIZED[key] = path
        return self.spark.read.parquet(path)

    def silver(self) -> DataFrame:
        s, bronze = self.settings, self.bronze()
        return self.materialized("silver", lambda: build_silver(bronze, self.synonyms(), s.as_of, s.now, tasks_for(bronze)))

    def gold(self, name: str) -> DataFrame:
        return self.materialized(name, lambda: GOLD_BUILDERS[name](self))


def _controls(ws: Workspace) -> DataFrame:
    return signals.validate_positive_controls(ws.controls(), ws.gold("disproportionality"), ws.settings.now)


GOLD_BUILDERS: dict[str, Callable[[Workspace], DataFrame]] = {
    "fact_events": lambda ws: marts.fact_events(ws.silver(), ws.settings.now),
    "drug_safety_profile": lambda ws: marts.drug_safety_profile(ws.silver(), ws.monitored(), ws.settings.now),
    "reaction_frequency": lambda ws: marts.reaction_frequency(ws.silver(), ws.monitored(), ws.settings.now),
    "patient_demographics": lambda ws: marts.patient_demographics(ws.silver(), ws.monitored(), ws.settings.now),
    "polypharmacy_signals": lambda ws: marts.polypharmacy_signals(ws.silver(), ws.settings.now),
    "disproportionality": lambda ws: signals.disproportionality(ws.silver(), ws.monitored(), ws.settings.now),
    "validate_positive_controls": _controls,
    "data_quality_metrics": lambda ws: quality.data_quality_metrics(ws.bronze(), ws.silver()),
}
GOLD_TABLES = tuple(GOLD_BUILDERS)
