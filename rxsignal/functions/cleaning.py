"""Column rules that turn raw bronze values into the cleaned (silver) columns.

Each function takes and returns Columns, so the rules compose into one
projection that Spark compiles with whole-stage code generation; none of them
needs Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxsignal.functions.rounding import round_half_up

# Age-unit codes: 800 decade, 801 year, 802 month, 803 week, 804 day, 805 hour.
AGE_UNIT_DECADE = 800
AGE_UNIT_YEAR = 801
AGE_UNIT_DIVISORS = {802: 12.0, 803: 52.0, 804: 365.0, 805: 8760.0}

# Age groups, in order; the labels are one year off their bounds by design of the source data model.
AGE_GROUPS = ("0-18", "19-40", "41-60", "60+", "Unknown")

# Sex codes 1 and 2; every other code, null included, is Unknown.
SEX_LABELS = {1: "Male", 2: "Female"}
SEX_DOMAIN = ("Male", "Female", "Unknown")

# Reaction-outcome codes as the source model labels them; anything else is Other.
# Note: in the ICH E2B coding 1 means "recovered" and 5 "fatal"; the labels are kept
# as the source model has them, and fatality rates use the death flag instead.
OUTCOME_LABELS = {1: "Fatal", 2: "Serious", 3: "Hospitalized", 4: "Disability", 5: "Congenital Anomaly"}
OUTCOME_DOMAIN = ("Fatal", "Serious", "Hospitalized", "Disability", "Congenital Anomaly", "Other")

# Drug-name cleaning, applied in this order after upper-casing and trimming spaces;
# each match is replaced by one space and the result trimmed again.
DRUG_NAME_PATTERNS = (
    r"\([^)]*\)",
    r"\b[0-9]+(\.[0-9]+)?\s*(MG|MCG|G|ML|IU|%|UNITS?)\b",
    r"\b(TABLET|TABLETS|CAPSULE|CAPSULES|EC|XR|ER|SR|CR|DR|ODT|ORAL|SOLUTION|SUSPENSION|INJECTION"
    r"|EXTENDED RELEASE|DELAYED RELEASE)\b",
    r"[^A-Z0-9 ]",
    r"\s+",
)

EIGHT_DIGITS = r"^[0-9]{8}$"
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def age_in_years(age: Column, unit: Column) -> Column:
    """Reported age converted to years by its unit code; unknown units give null."""
    a = age.cast("double")
    expr = F.when(age.isNull(), F.lit(None)).when(unit == AGE_UNIT_DECADE, a * 10.0)
    expr = expr.when(unit.isNull() | (unit == AGE_UNIT_YEAR), a)
    for code, divisor in AGE_UNIT_DIVISORS.items():
        expr = expr.when(unit == code, a / F.lit(divisor))
    return expr.otherwise(F.lit(None)).cast("double")


def plausible_age(years: Column) -> Column:
    """Age rounded half up to one decimal when it lies in (0, 150], else null."""
    return F.when((years > 0) & (years <= 150), round_half_up(years, 1)).cast("double")


def age_group(years: Column) -> Column:
    """Age group from the unrounded age in years."""
    return (
        F.when(years.isNull() | (years <= 0) | (years > 150), F.lit("Unknown"))
        .when(years < 18, F.lit("0-18"))
        .when(years < 40, F.lit("19-40"))
        .when(years < 60, F.lit("41-60"))
        .otherwise(F.lit("60+"))
    )


def flag_or_zero(code: Column) -> Column:
    """Seriousness code with null replaced by 0; 1 (yes) and 2 (no) are kept as coded."""
    return F.coalesce(code.cast("int"), F.lit(0))


def suspect_flag(role: Column) -> Column:
    """1 when the drug's role code is 1 (suspect), else 0."""
    return F.when(role == 1, F.lit(1)).otherwise(F.lit(0))


def code_label(code: Column, labels: dict[int, str], default: str) -> Column:
    expr = None
    for k, v in labels.items():
        expr = F.when(code == k, F.lit(v)) if expr is None else expr.when(code == k, F.lit(v))
    return expr.otherwise(F.lit(default))


def sex_label(code: Column) -> Column:
    return code_label(code, SEX_LABELS, "Unknown")


def outcome_label(code: Column) -> Column:
    return code_label(code, OUTCOME_LABELS, "Other")


def weight_kg(weight: Column) -> Column:
    return weight.cast("decimal(10,2)")


def dose_number(text: Column) -> Column:
    """A plain decimal number as DECIMAL(18,4), rounded half up; anything else (or too large) null."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("decimal(18,4)"))


def strict_date(text: Column) -> Column:
    """``yyyyMMdd`` text to a date; null unless exactly eight digits forming a real calendar day."""
    return F.when(text.rlike(EIGHT_DIGITS), F.call_function("try_to_date", text, F.lit("yyyyMMdd")))


def days_between(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier).cast("int")


def upper_trim(text: Column) -> Column:
    """Upper-case after removing leading and trailing space characters (tabs stay)."""
    return F.upper(F.trim(text))


def clean_drug_name(name: Column) -> Column:
    """Strip parentheses, strengths, dosage-form words and punctuation from a product name."""
    out = upper_trim(name)
    for pattern in DRUG_NAME_PATTERNS:
        out = F.regexp_replace(out, pattern, " ")
    return F.trim(out)


def canonical_drug(synonym: Column, cleaned: Column, raw: Column) -> Column:
    """The synonym's canonical name, else the non-empty cleaned name, else the raw name."""
    return F.coalesce(synonym, F.nullif(cleaned, F.lit("")), raw)


def event_key(report_id: Column, drug_name: Column, reaction_name: Column) -> Column:
    """Hex MD5 of ``report||drug||reaction`` over raw values, ``NO_REACTION`` for a null reaction."""
    return F.md5(F.concat_ws("||", report_id, drug_name, F.coalesce(reaction_name, F.lit("NO_REACTION"))))


def strip_all_whitespace(text: Column) -> Column:
    """Remove leading and trailing white space of any kind; blank becomes null."""
    ws = r"[\s\p{Z}\x{85}\x{1C}-\x{1F}]"
    stripped = F.regexp_replace(text, f"^{ws}+|{ws}+$", "")
    return F.nullif(stripped, F.lit(""))
