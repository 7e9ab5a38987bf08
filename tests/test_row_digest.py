"""Rows have equal digests exactly when grouping by all columns puts them together."""

import datetime as dt

from churnlake.operators.quality import repeated_row_audit


def test_digest_tells_rows_apart_as_grouping_does(spark):
    at = dt.datetime(2025, 1, 1)
    rows = [
        (1, None, "b", 0.0, at), (1, None, "b", -0.0, at),
        (1, "", "b", 0.0, at), (1, "-", "b", 0.0, at), (1, "b", None, 0.0, at),
        (1, "a1:", "b", float("nan"), at), (1, "a1:", "b", float("nan"), at), (1, "a", "1:b", float("nan"), at),
        (1, "a", "b", None, at), (1, "a", "b", None, at + dt.timedelta(microseconds=1)),
        (None, "a", "b", None, at), (None, "a", "b", None, at),
    ]
    df = spark.createDataFrame(rows, "file_id bigint, a string, b string, x double, t timestamp_ntz")
    got = {r.file_id: (r.rows, r.distinct_rows, r.repeated) for r in repeated_row_audit(df).collect()}
    assert got == {1: (10, 8, 2), None: (2, 1, 1)}
