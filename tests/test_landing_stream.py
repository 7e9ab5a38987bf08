"""Continuous loading of landed files, on small files made up for these tests."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException

from churnlake.plans import bronze
from churnlake.streaming.jobs import start_extract_ingest

HEADER = "customerID,tenure,MonthlyCharges"


def land(folder, name, text, when):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(text)
    os.utime(path, (when, when))


def test_files_are_known_by_the_manifest_and_keep_their_last_row(spark, scratch):
    landing, warehouse, checkpoint = (f"{scratch}/{n}" for n in ("landing", "warehouse", "checkpoint"))
    day = lambda n: dt.datetime(2026, 1, n)
    listed = [(501, "crm_a/rows_1.csv", day(1))]
    manifest = lambda: spark.createDataFrame(listed, "file_id bigint, file_name string, snapshot_at timestamp_ntz")

    def run():
        start_extract_ingest(spark, landing, warehouse, checkpoint, manifest).awaitTermination()
        return sorted((r.customerID, r.file_id, r.snapshot_at) for r in bronze.raw_table(spark, warehouse).collect())

    land(landing, "crm_a/rows_1.csv", f"{HEADER}\na,1,2.5\nb,2,3.5".encode(), 1_700_000_000)
    assert run() == [("a", 501, day(1)), ("b", 501, day(1))]
    land(landing, "crm_b/rows_1.csv", f"{HEADER}\nc,1,2.5\nd\xff,2,3.5\n".encode("latin-1"), 1_700_000_001)
    with pytest.raises(StreamingQueryException):
        run()  # the manifest doesn't list the file yet
    listed.append((502, "crm_b/rows_1.csv", day(2)))
    assert run() == [("a", 501, day(1)), ("b", 501, day(1)), ("c", 502, day(2)), ("d�", 502, day(2))]
    assert len(run()) == 4
