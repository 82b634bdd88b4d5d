"""Reaction terms that describe product use or lab values rather than an adverse reaction.

The short list is dropped from reaction rankings; the long list (short list plus
ten more) is dropped from disproportionality analysis. Terms are compared with
the upper-cased reaction name.
"""

SHORT_EXCLUDED_TERMS = (
    "OFF LABEL USE",
    "PRODUCT USE ISSUE",
    "PRODUCT USE IN UNAPPROVED INDICATION",
    "DRUG USE FOR UNKNOWN INDICATION",
    "NO ADVERSE EVENT",
    "INCORRECT DOSE ADMINISTERED",
    "PRODUCT DOSE OMISSION ISSUE",
)

LONG_EXCLUDED_TERMS = SHORT_EXCLUDED_TERMS + (
    "INTENTIONAL PRODUCT USE ISSUE",
    "ANTICOAGULATION DRUG LEVEL ABOVE THERAPEUTIC",
    "ANTICOAGULATION DRUG LEVEL BELOW THERAPEUTIC",
    "DRUG LEVEL ABOVE THERAPEUTIC",
    "DRUG LEVEL BELOW THERAPEUTIC",
    "INTERNATIONAL NORMALISED RATIO INCREASED",
    "INTERNATIONAL NORMALISED RATIO ABNORMAL",
    "X-RAY ABNORMAL",
    "ANTI-CYCLIC CITRULLINATED PEPTIDE ANTIBODY POSITIVE",
    "CONGENITAL ANOMALY",
)

TERM_LISTS = {"short": SHORT_EXCLUDED_TERMS, "long": LONG_EXCLUDED_TERMS}
