"""Silver rules on small made-up rows, and properties that must hold on any input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlake.operators import cleaning, quality
from churnlake.operators.quality import GateFailed
from churnlake.schema import RAW_SCHEMA
from helpers import normalise

T0 = dt.datetime(2025, 1, 1, 12, 0)
T1 = dt.datetime(2025, 2, 1, 12, 0)


def row(cid="0001-AAAAA", tenure=5, monthly=20.0, total="100.0", senior=0, contract="One year", snap=T0, loaded=T0, **kw):
    """A made-up raw subscriber row for the test; keyword arguments override columns."""
    base = {
        "customerID": cid, "gender": "Male", "SeniorCitizen": senior, "Partner": "No", "Dependents": "No",
        "tenure": tenure, "PhoneService": "Yes", "MultipleLines": "No", "InternetService": "DSL",
        "OnlineSecurity": "No", "OnlineBackup": "No", "DeviceProtection": "No", "TechSupport": "No",
        "StreamingTV": "No", "StreamingMovies": "No", "Contract": contract, "PaperlessBilling": "Yes",
        "PaymentMethod": "Mailed check", "MonthlyCharges": monthly, "TotalCharges": total, "Churn": "No",
        "file_id": 1, "snapshot_at": snap, "loaded_at": loaded,
    }
    base.update(kw)
    return tuple(base[f.name] for f in RAW_SCHEMA.fields)


def silver_of(spark, rows):
    return cleaning.silver_rows(spark.createDataFrame(rows, RAW_SCHEMA))


def ids(df):
    return sorted(r["customerID"] for r in df.collect())


def test_trimmed_ids_merge(spark):
    out = silver_of(spark, [row(cid="A"), row(cid=" A ", loaded=T1)])
    assert ids(out) == ["A"]


def test_missing_values_drop(spark):
    rows = [row(cid=None), row(cid="B", total=" "), row(cid="C", total="n/a"), row(cid="D", total="NaN"),
            row(cid="E", total="1,234.50"), row(cid="F", monthly=float("nan")), row(cid="G", tenure=None)]
    assert ids(silver_of(spark, rows)) == []


def test_blank_id_kept_and_tab_kept(spark):
    out = silver_of(spark, [row(cid="   "), row(cid="H", gender="\tMale")]).collect()
    by_id = {r["customerID"]: r for r in out}
    assert "" in by_id and by_id["H"]["gender"] == "\tMale"


def test_tenure_bounds(spark):
    assert ids(silver_of(spark, [row(cid="I", tenure=0), row(cid="J", tenure=-1)])) == ["I"]


def test_valid_copy_survives(spark):
    rows = [row(cid="K", total=" ", snap=T1), row(cid="K", total="55.5", snap=T0)]
    out = silver_of(spark, rows).collect()
    assert len(out) == 1 and out[0]["TotalCharges"] == 55.5


def test_latest_snapshot_wins_and_ties_are_stable(spark):
    rows = [row(cid="L", contract="One year", snap=T0), row(cid="L", contract="Two year", snap=T1),
            row(cid="M", contract="Two year"), row(cid="M", contract="One year")]
    out = {r["customerID"]: r["Contract"] for r in silver_of(spark, rows).collect()}
    assert out == {"L": "Two year", "M": "One year"}
    again = {r["customerID"]: r["Contract"] for r in silver_of(spark, list(reversed(rows))).collect()}
    assert again == out


def test_senior_flag(spark):
    out = {r["customerID"]: r["IsSenior"] for r in silver_of(spark, [row(cid="N", senior=None), row(cid="O", senior=2), row(cid="P", senior=1)]).collect()}
    assert out == {"N": False, "O": False, "P": True}


def test_negative_charge_kept_and_audited(spark):
    s = silver_of(spark, [row(cid="Q", monthly=-5.0), row(cid="R", total="-3")])
    assert ids(s) == ["Q", "R"]
    assert ids(quality.audit_negative_charges(s)) == ["Q", "R"]


def test_gate_report_raises_on_failure(spark):
    raw = spark.createDataFrame([row(cid=None)], RAW_SCHEMA)
    report = quality.quality_gate_report(raw, cleaning.silver_rows(raw))
    with pytest.raises(GateFailed) as failure:
        quality.enforce(report)
    rules = {(r["layer"], r["rule"]): r["passed"] for r in failure.value.report}
    assert rules[("raw", "all")] and not rules[("silver", "non_empty")] and not rules[("silver", "all")]


def test_silver_ignores_partitioning(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/subscriber_rows.parquet")
    a = normalise([tuple(r) for r in cleaning.silver_rows(raw).collect()])
    b = normalise([tuple(r) for r in cleaning.silver_rows(raw.repartition(13, "file_id")).collect()])
    assert a == b


def test_silver_is_idempotent(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/subscriber_rows.parquet")
    once = cleaning.silver_rows(raw)
    twice = cleaning.silver_rows(once.drop("IsSenior").withColumn("TotalCharges", F.col("TotalCharges").cast("string")))
    assert normalise([tuple(r) for r in once.collect()]) == normalise([tuple(r) for r in twice.collect()])


def test_csv_read_and_overwrite_round_trip(spark, scratch):
    from churnlake.plans.publish import overwrite
    from churnlake.sources.csv_files import read_csv

    # Made-up rows written as CSV, read back with inference and with a declared schema.
    df = spark.createDataFrame([("0001-AAAAA", 3, 20.5), ("0002-BBBBB", 0, 19.0)], "customerID string, tenure int, MonthlyCharges double")
    df.write.mode("overwrite").option("header", True).csv(f"{scratch}/csv")
    inferred = read_csv(spark, f"{scratch}/csv")
    assert dict(inferred.dtypes) == {"customerID": "string", "tenure": "int", "MonthlyCharges": "double"}
    declared = read_csv(spark, f"{scratch}/csv", "customerID string, tenure string, MonthlyCharges string")
    assert sorted(r["tenure"] for r in declared.collect()) == ["0", "3"]
    overwrite(inferred, f"{scratch}/pq")
    overwrite(inferred.limit(1), f"{scratch}/pq")
    assert spark.read.parquet(f"{scratch}/pq").count() == 1


def test_command_line_report_and_refresh(spark, sf0001, scratch, capsys):
    from churnlake.__main__ import main

    main(["report", "late_file_report", sf0001])
    assert "max_delay_hours" in capsys.readouterr().out
    main(["refresh", sf0001, f"{scratch}/wh", "--policy", "drop"])
    lines = [ln for ln in capsys.readouterr().out.splitlines() if ln.startswith("{")]
    assert len(lines) == 7 and all('"passed": true' in ln for ln in lines)
