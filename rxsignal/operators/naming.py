"""Upkeep of the synonym table: drug names that it doesn't cover, and what each probably means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
MIN_LENGTH = 6  # of names that are compared by spelling


def known_names(synonyms: DataFrame, monitored: DataFrame) -> DataFrame:
    """(known, meaning): every spelling with its canonical name; canonical and monitored names mean themselves."""
    itself = lambda column: [F.col(column).alias("known"), F.col(column).alias("meaning")]
    return (synonyms.select(F.col("drug_name_variant").alias("known"), F.col("canonical_name").alias("meaning"))
            .union(synonyms.select(*itself("canonical_name"))).union(monitored.select(*itself("drug_name")))
            .filter("known <> '' and meaning <> ''").distinct())


def uncovered_names(silver: DataFrame, synonyms: DataFrame, monitored: DataFrame) -> DataFrame:
    """(drug_name, reports) of the names in silver that are neither canonical nor monitored."""
    covered = synonyms.select(F.col("canonical_name").alias("drug_name")).union(monitored.select("drug_name"))
    return (silver.select("drug_name", "report_id").join(covered, "drug_name", "left_anti").distinct()
            .groupBy("drug_name").agg(F.count("*").alias("reports")))


def find_by_words(names: DataFrame, known: DataFrame) -> DataFrame:
    """The longest known name that stands in each name as whole words. Every run of a name's words is looked up,
    so the two tables are joined by equality; runs are no longer than the longest known name."""
    most = known.agg(F.max(F.size(F.split("known", " ")))).first()[0] or 0
    words = names.select("drug_name", F.split("drug_name", " ").alias("words"))
    starts = words.select("drug_name", F.posexplode("words").alias("at", "_"), "words")
    runs = starts.select("drug_name", "words", "at", F.explode(F.sequence(F.lit(1), F.least(F.lit(max(most, 1)), F.size("words") - F.col("at")))).alias("n"))
    phrases = runs.select("drug_name", F.array_join(F.slice("words", F.col("at") + 1, F.col("n")), " ").alias("known")).distinct()
    return _best(phrases.join(known, "known"), -F.length("known"))


def _pieces(length: Column, part: Column) -> tuple[Column, Column]:
    """Where a part of a name of this length starts, from 0, and how long it is. There is one part more than edits."""
    start = F.floor(length * part / (MAX_EDITS + 1)).cast("int")
    return start, F.floor(length * (part + 1) / (MAX_EDITS + 1)).cast("int") - start


def find_by_spelling(names: DataFrame, known: DataFrame) -> DataFrame:
    """The known name at the least edit distance from each name, if that is at most ``MAX_EDITS``.

    A known name is cut into one part more than edits, so one part stays whole and moves by as many places at
    most. Names are joined on such parts, and only the pairs found are compared.
    """
    parts, shifts = F.sequence(F.lit(0), F.lit(MAX_EDITS)), F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))
    size = F.length("known")
    index = (known.filter(size >= MIN_LENGTH).select("known", "meaning", size.alias("size"), F.explode(parts).alias("part"))
             .withColumn("piece", F.substring(F.col("known"), _pieces(F.col("size"), F.col("part"))[0] + 1, _pieces(F.col("size"), F.col("part"))[1])))
    length = F.length("drug_name")
    sizes = F.sequence(F.greatest(length - MAX_EDITS, F.lit(MIN_LENGTH)), length + MAX_EDITS)
    tried = (names.filter(length >= MIN_LENGTH).select("drug_name", F.explode(sizes).alias("size"))
             .select("*", F.explode(parts).alias("part")).select("*", F.explode(shifts).alias("shift")))
    start, long = _pieces(F.col("size"), F.col("part"))
    looked_up = (tried.filter((start + F.col("shift")).between(0, length - long))
                 .select("drug_name", "size", "part", F.substring(F.col("drug_name"), start + F.col("shift") + 1, long).alias("piece")).distinct())
    near = looked_up.join(index, ["size", "part", "piece"]).select("drug_name", "known", "meaning").distinct()
    edits = F.levenshtein("drug_name", "known", MAX_EDITS)  # -1 if there are more
    return _best(near.withColumn("edits", edits).filter("edits >= 0"), F.col("edits"))


def _best(found: DataFrame, order: Column) -> DataFrame:
    """Of each name's candidates the first in this order, then by known name and meaning."""
    return found.groupBy("drug_name").agg(F.min(F.struct(order.alias("order"), "known", "meaning"))["meaning"].alias("suggested_name"))


def synonym_suggestions(silver: DataFrame, synonyms: DataFrame, monitored: DataFrame) -> DataFrame:
    """Uncovered drug names with their reports and the known drug each probably means: by its words, else by its
    spelling, else null."""
    names = uncovered_names(silver, synonyms, monitored)
    known = known_names(synonyms, monitored)
    by_words = find_by_words(names, known).withColumn("match", F.lit("words"))
    by_spelling = find_by_spelling(names.join(by_words, "drug_name", "left_anti"), known).withColumn("match", F.lit("spelling"))
    return names.join(by_words.unionByName(by_spelling), "drug_name", "left").select("drug_name", "reports", "suggested_name", "match")
