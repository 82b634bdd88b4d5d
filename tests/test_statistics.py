"""The disproportionality formulas against worked 2x2 tables."""

import pytest
from pyspark.sql import functions as F

from rxsignal.operators.signals import score

# (a, b, c, d) -> prr (lo, hi), ror (lo, hi), chi-squared, prr_signal, ror_signal
WORKED = [
    ((20, 80, 10, 890), (17.417, 8.523, 35.592), (21.597, 9.920, 47.020), 110.35, True, True),
    ((10, 90, 90, 810), (1.035, 0.565, 1.895), (1.039, 0.529, 2.040), 0.00, False, False),
    ((30, 70, 150, 750), (1.808, 1.300, 2.515), (2.157, 1.362, 3.415), 10.84, False, True),
    ((3, 47, 2, 948), (26.106, 5.280, 129.067), (27.956, 5.374, 145.419), 32.00, True, True),
    ((5, 45, 0, 950), (205.118, 11.500, 3658.572), (229.791, 12.514, 4219.710), 95.48, True, True),
]


@pytest.mark.parametrize("cells, prr, ror, chi2, prr_sig, ror_sig", WORKED)
def test_worked_tables(spark, cells, prr, ror, chi2, prr_sig, ror_sig):
    a, b, c, d = cells
    n = a + b + c + d
    df = spark.createDataFrame([(a, b, c, d, a + b, a + c, n)],
                               "reports_with_both long, b long, c long, d long, n_drug long, n_reaction long, n_total long")
    r = score(df).first()
    assert (r["prr"], r["prr_lower_95"], r["prr_upper_95"]) == pytest.approx(prr, abs=1e-9)
    assert (r["ror"], r["ror_lower_95"], r["ror_upper_95"]) == pytest.approx(ror, abs=1e-9)
    assert r["chi_squared"] == pytest.approx(chi2, abs=1e-9)
    assert (r["prr"] >= 2 and r["chi_squared"] >= 4 and a >= 3) == prr_sig
    assert (r["ror_lower_95"] > 1 and a >= 3) == ror_sig
    assert a + b + c + d == n


def test_zero_denominator_gives_null(spark):
    df = spark.createDataFrame([(5, 0, 0, 0, 5, 5, 5)],
                               "reports_with_both long, b long, c long, d long, n_drug long, n_reaction long, n_total long")
    assert score(df).select(F.col("chi_squared")).first()[0] is None
