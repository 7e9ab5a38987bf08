"""Scalar column expressions used by cleaning, audits and parsing.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlake.schema import TENURE_BANDS

# A plain decimal number: optional minus sign, digits, optional point and digits.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Digits grouped by comma thousands separators, optional point and digits.
GROUPED_PATTERN = r"^-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?\z"
# An integer, as an extract file writes SeniorCitizen and tenure.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# The four digits, hyphen and five capitals of a well-formed subscriber id.
ID_PATTERN = r"^[0-9]{4}-[A-Z]{5}\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove outer U+0020 spaces only; tabs and other blanks stay."""
    return F.trim(col(c))


def is_nan_text(c: str | Column) -> Column:
    """True when the text is NaN in any letter case."""
    return F.lower(col(c)) == F.lit("nan")


def parse_decimal(c: str | Column) -> Column:
    """Text to double: a plain decimal number, NaN text to NaN, anything else null.

    Surrounding spaces are ignored. Blank text, ``n/a`` and thousands
    separators such as ``1,234.50`` give null rather than an error.
    """
    t = trim_spaces(c)
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
        .when(is_nan_text(t), F.lit(float("nan")))
    )


def parse_integer_strict(c: str | Column) -> Column:
    """Text to int when it is exactly an integer that fits; otherwise null."""
    t = col(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_number_strict(c: str | Column) -> Column:
    """Text to double when it is exactly a decimal number or NaN; otherwise null."""
    t = col(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")).when(
        is_nan_text(t), F.lit(float("nan"))
    )


def missing(c: str | Column) -> Column:
    """Null, or NaN for a double column."""
    x = col(c)
    return x.isNull() | F.isnan(x)


def churn_label(c: str | Column = "Churn") -> Column:
    """1 for yes, 0 for no (trimmed, any case), null when not a label."""
    t = F.lower(trim_spaces(c))
    return F.when(t == "yes", F.lit(1)).when(t == "no", F.lit(0))


def tenure_band(c: str | Column = "tenure") -> Column:
    """Label of the tenure band holding a tenure in months; null below 0."""
    x = col(c)
    expr = None
    for label, lo, hi in TENURE_BANDS:
        cond = x >= lo if hi is None else x.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Signed hours from ``earlier`` to ``later`` as a double, to the microsecond."""
    micros = F.timestamp_diff("MICROSECOND", col(earlier), col(later))
    return micros.cast("double") / F.lit(3600.0 * 1e6)


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, free of time zones."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col(c))
