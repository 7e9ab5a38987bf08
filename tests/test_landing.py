"""Landing-manifest jobs agree with DuckDB statements of their rules."""

import pytest

from churnlake.plans import expected_sql as X
from churnlake.plans import landing as L
from helpers import assert_same

CASES = [
    ("landing_file_status", L.landing_file_status, X.LANDING_FILE_STATUS),
    ("duplicate_file_detection", L.duplicate_file_detection, X.DUPLICATE_FILE_DETECTION),
    ("late_file_report", L.late_file_report, X.LATE_FILE_REPORT),
    ("header_schema_drift", L.header_schema_drift, X.HEADER_SCHEMA_DRIFT),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_landing_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)
