"""Each job with reference SQL returns the same rows as that SQL in DuckDB.

Runs at sf0.01 and on the odd tables (nulls, repeated rows and keys); the odd
synonym table maps one spelling to two names, which the jobs reject, so the odd
comparison uses a copy of the folder without the second mapping of that spelling.
"""

import os
import shutil
import tempfile

import duckdb
import pytest

from frames import compare
from rxsignal.plans import jobs
from rxsignal.plans.reference_sql import reference_sql
from rxsignal.sources.seeds import SeedError

SQL = reference_sql()


@pytest.fixture(scope="module")
def odd_clean(data_root):
    src = os.path.join(data_root, "odd")
    folder = tempfile.mkdtemp(prefix="rxsignal-odd-")
    for name in os.listdir(src):
        if name != "drug_synonyms.parquet":
            shutil.copy(os.path.join(src, name), folder)
    con = duckdb.connect()
    con.execute(f"""
        COPY (SELECT * FROM read_parquet('{src}/drug_synonyms.parquet')
              QUALIFY count(DISTINCT canonical_name) OVER (PARTITION BY drug_name_variant) = 1
                   OR canonical_name = min(canonical_name) OVER (PARTITION BY drug_name_variant))
        TO '{folder}/drug_synonyms.parquet' (FORMAT parquet)""")
    return folder


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sf001(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.01")
    ok, msg = compare(getattr(jobs, name)(spark, folder), folder, SQL[name])
    assert ok, msg


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_odd(spark, odd_clean, name):
    ok, msg = compare(getattr(jobs, name)(spark, odd_clean), odd_clean, SQL[name])
    assert ok, msg


def test_conflicting_synonyms_are_rejected(spark, data_root):
    with pytest.raises(SeedError):
        jobs.build_silver(spark, os.path.join(data_root, "odd")).collect()
