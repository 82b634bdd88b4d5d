"""Table jobs: each takes and returns DataFrames and is built from Spark's own operators."""
