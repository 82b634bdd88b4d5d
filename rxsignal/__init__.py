"""rxsignal: drug-safety analytics on Spark.

Adverse-event reports arrive as nested JSON search pages. This package
flattens and validates them into an append-only raw table (bronze), cleans
and deduplicates that into one analysis table (silver), and derives result
tables from it: safety profiles, reaction rankings, demographic breakdowns,
co-reported drug pairs, disproportionality signals (PRR, ROR, chi-squared)
and data-quality checks. Every step is a DataFrame function built from
Spark's own operators, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
