"""Columns built once and used for many DataFrames.

Building a large projection takes a call to the JVM for each step, which a job that runs hundreds of small loads
would pay for every load. Columns aren't tied to a DataFrame, so they can be kept for as long as the application runs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark.sql import SparkSession

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Keep what ``build`` returns for its (hashable) arguments until the Spark application ends."""

    @lru_cache(maxsize=32)
    def kept(application: str, *args) -> Built:
        return build(*args)

    @wraps(build)
    def wrapped(*args) -> Built:
        return kept(SparkSession.active().sparkContext.applicationId, *args)

    return wrapped
