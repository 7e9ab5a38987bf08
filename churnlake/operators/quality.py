"""Data-quality checks, audits and gates.

Checks return small report frames computed in a single aggregate per input.
Gates turn a report into a decision and raise ``GateFailed`` carrying the
report, so a failing layer never replaces its published tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions.text import (
    DECIMAL_PATTERN, GROUPED_PATTERN, ID_PATTERN, is_nan_text, missing, parse_decimal, trim_spaces,
)
from churnlake.schema import ALLOWED_VALUES, CATEGORY_COLUMNS, REQUIRED_COLUMNS, TRIMMED_COLUMNS


class GateFailed(RuntimeError):
    """A quality gate failed; ``report`` holds the rows that were evaluated."""

    def __init__(self, message: str, report: list):
        super().__init__(message)
        self.report = report


def distinct_with_null(c: Column) -> Column:
    """Exact number of distinct values, null counted as one value when present."""
    return F.count_distinct(c) + F.max(F.when(c.isNull(), F.lit(1)).otherwise(F.lit(0)))


def check_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null count per column (NaN and blank strings are values) and a verdict."""
    columns = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.unpivot([], columns, "column_name", "nulls")
    return stacked.withColumn("passed", F.col("nulls") == 0)


def check_unique_key(df: DataFrame, key: str = "customerID") -> DataFrame:
    """Total rows beside distinct trimmed keys, null counted as one key."""
    k = trim_spaces(key)
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"), distinct_with_null(k).alias("distinct_keys"))
    return agg.withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_keys"))


def distinct_count(df: DataFrame, key: str = "customerID") -> DataFrame:
    """Distinct values exactly as stored, null counted as one."""
    return df.agg(distinct_with_null(F.col(key)).alias("distinct_ids"))


def group_count(df: DataFrame, column: str) -> DataFrame:
    """Rows per value as stored; null is one group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def content_drift(rows: DataFrame, baseline: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How far each file's values in each column are from the baseline's.

    The distance is half the summed difference of the values' shares: 0 for
    equal shares, 1 when no value is shared, null without a baseline. Values
    that only the baseline has add what is left of its shares, so they need
    no join of their own. Values are trimmed; null counts as a value.
    """

    def counted(df: DataFrame, *keys: str) -> DataFrame:
        values = df.select(*keys, *[trim_spaces(c).alias(c) for c in columns])
        return values.unpivot(list(keys), list(columns), "column_name", "value").groupBy(*keys, "column_name", "value").count()

    known = counted(baseline).withColumnRenamed("count", "_known")
    sizes = known.groupBy("column_name").agg(F.sum("_known").alias("_size"))
    totals = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    same_value = (F.col("f.column_name") == F.col("b.column_name")) & F.col("f.value").eqNullSafe(F.col("b.value"))
    matched = (
        counted(rows, "file_id").alias("f").join(known.alias("b"), same_value, "left")
        .select("f.file_id", "f.column_name", "count", "_known")
        .join(totals, "file_id").join(sizes, "column_name", "left")
    )
    share, base_share = F.col("count") / F.col("rows"), F.coalesce("_known", F.lit(0)) / F.col("_size")
    distance = (F.sum(F.abs(share - base_share)) + 1 - F.sum(base_share)) / 2
    return matched.groupBy("file_id", "column_name", "rows").agg(
        F.count_if(F.col("_known").isNull()).alias("new_values"), distance.alias("distance")
    )


def audit_domain(df: DataFrame, column: str = "SeniorCitizen", allowed: Sequence = (0, 1)) -> DataFrame:
    """Frequency of each value with a flag for membership of the allowed set."""
    out = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    return out.withColumn("in_domain", F.coalesce(F.col("value").isin(list(allowed)), F.lit(False)))


def audit_negative_tenure(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("tenure") < 0)


def audit_negative_charges(silver: DataFrame) -> DataFrame:
    return silver.where((F.col("MonthlyCharges") < 0) | (F.col("TotalCharges") < 0))


def _classes_frame(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """The fixed list of class labels, so that empty classes still get a row."""
    return spark.createDataFrame([(n,) for n in names], "class string")


def _classified_report(df: DataFrame, cls: Column, value: Column, names: Sequence[str]) -> DataFrame:
    """Rows and distinct values per class, one row for every class name."""
    counted = df.select(cls.alias("class"), value.alias("_v")).groupBy("class").agg(
        F.count(F.lit(1)).alias("rows"), distinct_with_null(F.col("_v")).alias("_d")
    )
    classes = _classes_frame(df.sparkSession, names)
    out = classes.join(counted, "class", "left")
    return out.select(
        "class",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("_d"), F.lit(0)).cast("bigint").alias("_d"),
    )


ID_CLASSES = ["null", "blank", "too_long", "control_char", "outer_spaces", "lower_case", "bad_format", "ok"]


def id_class(c: str = "customerID") -> Column:
    x = F.col(c)
    return (
        F.when(x.isNull(), "null")
        .when(trim_spaces(x) == "", "blank")
        .when(F.char_length(x) > 20, "too_long")
        .when(x.rlike(r"[\x00-\x1F\x7F-\x9F]"), "control_char")
        .when(trim_spaces(x) != x, "outer_spaces")
        .when(x.rlike(r"\p{Ll}"), "lower_case")
        .when(~x.rlike(ID_PATTERN), "bad_format")
        .otherwise("ok")
    )


def id_hygiene_audit(raw: DataFrame) -> DataFrame:
    """Rows and distinct ids per id defect class; every class is listed."""
    rep = _classified_report(raw, id_class("customerID"), F.col("customerID"), ID_CLASSES)
    return rep.select("class", "rows", F.col("_d").alias("distinct_ids"))


TOTAL_CHARGES_CLASSES = ["null", "blank", "number", "nan", "grouped", "other"]


def total_charges_class(c: str = "TotalCharges") -> Column:
    x = F.col(c)
    t = trim_spaces(x)
    return (
        F.when(x.isNull(), "null")
        .when(t == "", "blank")
        .when(t.rlike(DECIMAL_PATTERN), "number")
        .when(is_nan_text(t), "nan")
        .when(t.rlike(GROUPED_PATTERN), "grouped")
        .otherwise("other")
    )


def total_charges_parse_audit(raw: DataFrame) -> DataFrame:
    """Rows and distinct stored values per class of TotalCharges text."""
    rep = _classified_report(raw, total_charges_class(), F.col("TotalCharges"), TOTAL_CHARGES_CLASSES)
    return rep.select("class", "rows", F.col("_d").alias("distinct_values"))


def category_domain_audit(raw: DataFrame, allowed: dict[str, Sequence[str]] = ALLOWED_VALUES) -> DataFrame:
    """Rows per (column, trimmed value) outside the column's allowed set, null included.

    Each row is unpivoted into one (column, value) pair per audited column,
    allowed values are filtered out before the shuffle, and the rest counted.
    """
    columns = [c for c in CATEGORY_COLUMNS + ["Churn"] if c in allowed]
    keep = [
        F.when(~F.coalesce(trim_spaces(c).isin(list(allowed[c])), F.lit(False)), F.struct(
            F.lit(c).alias("column_name"), trim_spaces(c).alias("value")))
        for c in columns
    ]
    pairs = raw.select(F.explode(F.filter(F.array(*keep), lambda s: s.isNotNull())).alias("p"))
    return pairs.groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def bronze_hot_keys(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k ids with most rows (null left out) and their share of all rows.

    Counting is a partial aggregate; the top k is taken per partition and
    merged, ranked inside one array of at most k entries, and the table
    total is a scalar subquery.
    """
    total = raw.select(F.count(F.lit(1))).scalar()
    counts = raw.where(F.col("customerID").isNotNull()).groupBy("customerID").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("customerID").asc()).limit(k)
    entries = F.struct((-F.col("rows")).alias("neg_rows"), "customerID", "rows")
    ordered = top.agg(F.array_sort(F.collect_list(entries)).alias("top"))
    ranked = ordered.select(F.posexplode("top").alias("pos", "t"))
    return ranked.select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("t.customerID").alias("customerID"),
        F.col("t.rows").alias("rows"),
        (F.col("t.rows").cast("double") / total).alias("share"),
    )


def row_digest(rows: DataFrame) -> Column:
    """SHA-256 of a row's values, equal for rows that grouping by all columns would put together."""
    parts = []
    for name, kind in rows.dtypes:
        # -0.0 equals 0.0, but is written differently.
        value = F.when(F.col(name) == 0, F.lit(0.0)).otherwise(F.col(name)) if kind in ("double", "float") else F.col(name)
        text = value.cast("string")
        # With its length before it, no value can run into the next; null has none.
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def repeated_row_audit(raw: DataFrame) -> DataFrame:
    """Per file: rows, distinct full rows and the rows that repeat another.

    Rows are compared by the SHA-256 digest of all their values, so little of them is
    kept and moved. Copies are counted map-side first, so a row copied many times costs
    one partial counter per partition.
    """
    copies = raw.groupBy("file_id", row_digest(raw).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    per_file = copies.groupBy("file_id").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_file.withColumn("repeated", F.col("rows") - F.col("distinct_rows"))


def cleaning_reconciliation(raw: DataFrame) -> DataFrame:
    """Raw rows split by the cleaning step that removes them, in one pass.

    The survivors are exactly one per distinct id among rows that pass the
    row rules, so their count is a distinct count; no ranking is needed.
    """
    parsed = raw.select(
        *[trim_spaces(c).alias(c) if c in TRIMMED_COLUMNS else F.col(c) for c in ("customerID", "tenure", "MonthlyCharges")],
        parse_decimal("TotalCharges").alias("TotalCharges"),
    )
    miss = F.col("customerID").isNull() | F.col("tenure").isNull() | missing("MonthlyCharges") | missing("TotalCharges")
    neg = ~miss & (F.col("tenure") < 0)
    valid = ~miss & (F.col("tenure") >= 0)
    agg = parsed.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(miss).alias("dropped_missing"),
        F.count_if(neg).alias("dropped_tenure"),
        F.count_distinct(F.when(valid, F.col("customerID"))).alias("rows_after"),
    )
    return agg.select(
        "rows_before", "dropped_missing", "dropped_tenure",
        (F.col("rows_before") - F.col("dropped_missing") - F.col("dropped_tenure") - F.col("rows_after")).alias("dropped_duplicates"),
        "rows_after",
    )


# ---------------------------------------------------------------- gates


def gate_measures(df: DataFrame, not_null: Sequence[str]) -> list[Column]:
    """Aggregate expressions: the row count and the null count per column."""
    return [F.count(F.lit(1)).alias("rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in not_null]


def layer_rules(layer: str, df: DataFrame, not_null: Sequence[str]) -> DataFrame:
    """Report rows (layer, rule, measure, passed) for one layer, from one aggregate.

    Rules: ``non_empty`` (row count above 0), ``not_null:<col>`` (no nulls;
    NaN is not null) and ``all`` (number of failed rules, passing at 0).
    """
    agg = df.agg(*gate_measures(df, not_null))
    rules = [F.struct(F.lit("non_empty").alias("rule"), F.col("rows").alias("measure"), (F.col("rows") > 0).alias("passed"))]
    rules += [
        F.struct(F.lit(f"not_null:{c}").alias("rule"), F.col(c).alias("measure"), (F.col(c) == 0).alias("passed"))
        for c in not_null
    ]
    failed = None
    for r in rules:
        one = F.when(r.getField("passed"), F.lit(0)).otherwise(F.lit(1))
        failed = one if failed is None else failed + one
    rules.append(F.struct(F.lit("all").alias("rule"), failed.cast("bigint").alias("measure"), (failed == 0).alias("passed")))
    out = agg.select(F.explode(F.array(*rules)).alias("r"))
    return out.select(F.lit(layer).alias("layer"), "r.rule", F.col("r.measure").cast("bigint").alias("measure"), "r.passed")


def quality_gate_report(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Raw and silver gate rules with their measures and verdicts."""
    return layer_rules("raw", raw, []).unionByName(layer_rules("silver", silver, REQUIRED_COLUMNS))


def enforce(report: DataFrame) -> list:
    """Collect a (small) gate report and raise if any rule failed."""
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        raise GateFailed(f"quality gate failed: {[tuple(r) for r in failed]}", rows)
    return rows


def null_key_count(columns: Sequence[str]) -> Column:
    """Rows with a null in any of the columns; 0 when none are tested."""
    if not columns:
        return F.lit(0).cast("bigint")
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return F.count_if(cond)


def table_gate(df: DataFrame, not_null: Sequence[str]) -> tuple[int, int, bool]:
    """(rows, rows with a null key, passed) of a table gate, in one aggregate."""
    row = df.agg(F.count(F.lit(1)).alias("rows"), null_key_count(not_null).alias("nk")).first()
    rows, nk = int(row["rows"]), int(row["nk"])
    return rows, nk, rows > 0 and nk == 0



def approx_hot_ids(raw: DataFrame, share: float = 0.01, max_tracked: int = 16384) -> DataFrame:
    """Ids holding more than ``share`` of all rows, found in one pass; null is no id but its rows count.

    A frequent-items sketch (``approx_top_k``) is built per partition and
    merged, beside the exact row count, in a single aggregate. With
    ``max_tracked`` counters an estimate errs by at most about
    3.5 / max_tracked of all rows, far inside half of ``share``, so ids are
    reported when their estimate reaches three quarters of ``share``: every
    id above ``share`` is reported, none below half of it.
    """
    k = int(2 / share)
    agg = raw.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(customerID, {k}, {int(max_tracked)}) FILTER (WHERE customerID IS NOT NULL)").alias("top"),
    )
    items = agg.select("n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.col("n") * F.lit(0.75 * share)).select(
        F.col("t.item").alias("customerID"), F.col("t.count").cast("bigint").alias("approx_rows")
    )
