"""Parsing extract files from their raw text lines into typed subscriber rows.

An extract file is stored as one row per line (file_id, line_no, line). Line 1
is the header naming the file's columns, in the sender's order. Each later
line is one comma-separated record; a field may be enclosed in double quotes,
inside which commas are literal and two quotes stand for one.

The parse is a distributed join, not a per-file loop: the header of every
file is reduced to a small per-file row (its text, field count and the
position of each subscriber column), joined to the file's lines by file_id,
and every line is split by one regular expression and typed with built-in
casts. A line is classified as one of

* ``header`` (line 1), ``empty``, ``header_copy`` (equal to the header),
* ``accepted``, or ``rejected`` with the first reason that applies:
  ``unclosed_quote``, ``field_count`` (differs from the header's),
  ``bad_number`` (SeniorCitizen or tenure not an integer, MonthlyCharges not
  a decimal number or NaN).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions.text import parse_integer_strict, parse_number_strict
from churnlake.schema import SUBSCRIBER_COLUMNS, subscriber_type

# Columns an extract line can fill: the 21 subscriber attributes and crm_c's region.
EXTRACT_COLUMNS = SUBSCRIBER_COLUMNS + ["region_code"]

# One field after a comma: a quoted field that ends at a comma or the end of
# the line, or else any run of non-commas (which keeps a malformed quoted
# field recognisable by its leading quote).
# The possessive repeats keep a field of any length from exhausting the stack.
_FIELD = r'"(?:[^"]++|"")*+"(?=,|\z)|[^,]*'
_SPLIT = r",(" + _FIELD + ")"
_QUOTED = r'^"(?:[^"]++|"")*+"\z'


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop one trailing carriage return, and a byte-order mark on line 1."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^\\ufeff", "")).otherwise(no_cr)


def split_fields(text: Column) -> Column:
    """The raw (still quoted) fields of a CSV record, as an array."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_SPLIT), 1)


def unquote_all(fields: Column) -> Column:
    """Field values of a split record: quotes removed, doubled quotes undone, empty as null.

    A field that starts with a quote and survived the split is a closed
    quoted field unless the record is rejected for an unclosed quote, so
    stripping the outer quotes needs no second regular expression.
    """
    stripped = F.transform(
        fields,
        lambda f: F.when(
            f.startswith('"') & (F.length(f) >= 2),
            F.regexp_replace(F.substr(f, F.lit(2), F.length(f) - F.lit(2)), '""', '"'),
        ).otherwise(f),
    )
    return F.transform(stripped, lambda v: F.when(v != "", v))


def header_table(lines: DataFrame, keys: Sequence[str] = ("file_id",)) -> DataFrame:
    """One row per file with a header: its cleaned text, field count and column positions.

    ``_p_<column>`` is the 1-based position of each extract column in the
    file's header, 0 when the header lacks it.
    """
    head = lines.where(F.col("line_no") == 1).select(
        *keys, clean_line(F.col("line"), F.col("line_no")).alias("_header")
    )
    names = F.transform(unquote_all(split_fields(F.col("_header"))), lambda v: F.coalesce(v, F.lit("")))
    head = head.withColumn("_names", names)
    return head.select(
        *keys,
        "_header",
        F.size("_names").alias("_header_n"),
        *[F.array_position(F.col("_names"), c).cast("int").alias(f"_p_{c}") for c in EXTRACT_COLUMNS],
    )


def classify_lines(lines: DataFrame, keys: Sequence[str] = ("file_id",)) -> DataFrame:
    """Every line with its class, reason and parsed, typed subscriber values.

    ``keys`` name the columns that identify a file. Output columns: the
    keys, line_no, line, status, reason, then the 22 extract columns typed
    as in the raw table (null unless accepted).
    """
    keys = list(keys)
    headers = header_table(lines, keys)
    body = lines.select(*keys, "line_no", "line", clean_line(F.col("line"), F.col("line_no")).alias("_text"))
    joined = body.join(headers, keys, "left")
    joined = joined.withColumn("_fields", split_fields(F.col("_text")))
    joined = joined.withColumn("_values", unquote_all(F.col("_fields")))
    joined = joined.withColumns(
        {
            f"_r_{c}": F.when(F.col(f"_p_{c}") > 0, F.try_element_at(F.col("_values"), F.col(f"_p_{c}")))
            for c in EXTRACT_COLUMNS
        }
    )
    typed = {}
    for c in EXTRACT_COLUMNS:
        v = F.col(f"_r_{c}")
        t = subscriber_type(c).simpleString() if c in SUBSCRIBER_COLUMNS else "string"
        if t == "int":
            typed[c] = parse_integer_strict(v)
        elif t == "double":
            typed[c] = parse_number_strict(v)
        else:
            typed[c] = v
    joined = joined.withColumns({f"_t_{c}": e for c, e in typed.items()})

    bad_quote = F.exists(F.col("_fields"), lambda f: f.startswith('"') & ~f.rlike(_QUOTED))
    bad_count = F.coalesce(F.size(F.col("_fields")) != F.col("_header_n"), F.lit(True))
    bad_number = None
    for c in ("SeniorCitizen", "tenure", "MonthlyCharges"):
        b = F.col(f"_r_{c}").isNotNull() & F.col(f"_t_{c}").isNull()
        bad_number = b if bad_number is None else bad_number | b
    reason = (
        F.when(bad_quote, F.lit("unclosed_quote"))
        .when(bad_count, F.lit("field_count"))
        .when(bad_number, F.lit("bad_number"))
    )
    status = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.col("_text") == "", F.lit("empty"))
        .when(F.col("_text") == F.col("_header"), F.lit("header_copy"))
        .when(reason.isNull(), F.lit("accepted"))
        .otherwise(F.lit("rejected"))
    )
    joined = joined.withColumn("status", status)
    accepted = F.col("status") == "accepted"
    return joined.select(
        *keys,
        F.col("line_no").cast("int").alias("line_no"),
        "line",
        "status",
        F.when(F.col("status") == "rejected", reason).alias("reason"),
        *[F.when(accepted, F.col(f"_t_{c}")).alias(c) for c in EXTRACT_COLUMNS],
    )


def accepted_rows(classified: DataFrame, keys: Sequence[str] = ("file_id",)) -> DataFrame:
    """Typed rows of accepted lines: the file keys, line_no, the 21 columns, region_code."""
    return classified.where(F.col("status") == "accepted").select(*keys, "line_no", *EXTRACT_COLUMNS)


def rejected_lines(classified: DataFrame, keys: Sequence[str] = ("file_id",)) -> DataFrame:
    """Rejected lines with their stored text and reason."""
    return classified.where(F.col("status") == "rejected").select(*keys, "line_no", "line", "reason")


def extract_csv_scan(lines: DataFrame) -> DataFrame:
    return accepted_rows(classify_lines(lines))


def scan_extracts(lines: DataFrame, keys: Sequence[str] = ("file_id",)) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, rejected lines with reasons) from a single classification of the lines."""
    classified = classify_lines(lines, keys=keys)
    return accepted_rows(classified, keys), rejected_lines(classified, keys)
