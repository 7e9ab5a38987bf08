"""The Spark extract parser agrees with a plain-Python reading of the rules."""

import pytest

from brute_parse import COLUMNS, parse_all
from churnlake.plans import landing
from churnlake.sources.extract import classify_lines
from helpers import duck, normalise

# Made-up extract lines for the test, covering quoting and malformed records.
HEADER = ",".join(COLUMNS[:21])
ODD_LINES = [
    (1, 1, "﻿" + HEADER),
    (1, 2, "0001-AAAAA,Male,0,Yes,No,5,Yes,No,DSL,No,No,No,No,No,No,One year,Yes,Mailed check,20.5,102.5,No"),
    (1, 3, "0002-BBBBB, Female ,,Yes,No,,Yes,No,DSL,No,No,No,No,No,No,One year,Yes,Mailed check,nan, ,Yes"),
    (1, 4, "0003-CCCCC,Male,x,Yes,No,5,Yes,No,DSL,No,No,No,No,No,No,One year,Yes,Mailed check,20.5,1,No"),
    (1, 5, ""),
    (1, 6, HEADER),
    (1, 7, "#junk line"),
    (1, 8, "0004-DDDDD,Male,0,Yes,No,5.5,Yes,No,DSL,No,No,No,No,No,No,One year,Yes,Mailed check,20.5,1,No"),
    (2, 1, '"customerID","Contract","tenure","MonthlyCharges","TotalCharges"\r'),
    (2, 2, '"0005-EEEEE","Two year","7","1e3","1,234.50"\r'),
    (2, 3, '"0006-FFFFF","Two year","7","NaN","1,234.50"\r'),
    (2, 4, '"0007-GGGGG","a ""quoted"", word","7","3.5",""\r'),
    (2, 5, '"0008-HHHHH","Two year","7","3.5","12\r'),
    (2, 6, '"0009-IIIII","Two"x,"7","3.5","12"\r'),
    (2, 7, "\r"),
]


def _spark_classes(df):
    return {(r["file_id"], r["line_no"]): (r["status"], r["reason"]) for r in df.collect()}


def _expected(rows):
    out = {}
    for fid, parsed in parse_all(rows).items():
        for no, status, reason, vals in parsed:
            out[(fid, no)] = (status, reason, vals)
    return out


def test_made_up_lines(spark):
    lines = spark.createDataFrame(ODD_LINES, "file_id long, line_no int, line string")
    got = classify_lines(lines)
    exp = _expected(ODD_LINES)
    spark_rows = {(r["file_id"], r["line_no"]): r for r in got.collect()}
    for key, (status, reason, vals) in exp.items():
        row = spark_rows[key]
        assert (row["status"], row["reason"]) == (status, reason), key
        if vals:
            assert normalise([tuple(row[c] for c in COLUMNS)]) == normalise([tuple(vals[c] for c in COLUMNS)]), key
    assert spark_rows[(1, 1)]["status"] == "header"
    assert spark_rows[(2, 4)]["Contract"] == 'a "quoted", word'


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parser_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = duck(data_dir).execute("SELECT file_id, line_no, line FROM extract_lines").fetchall()
    exp = _expected(rows)
    got = classify_lines(spark.read.parquet(f"{data_dir}/extract_lines.parquet"))
    got_rows = {(r["file_id"], r["line_no"]): r for r in got.collect()}
    assert len(got_rows) == len(rows)
    for key, (status, reason, vals) in exp.items():
        row = got_rows[key]
        assert (row["status"], row["reason"]) == (status, reason), key
        if vals:
            assert normalise([tuple(row[c] for c in COLUMNS)]) == normalise([tuple(vals[c] for c in COLUMNS)]), key


def test_quarantine_law(spark, sf001):
    """Rejected, accepted, header, empty and header-copy lines are all lines, each once."""
    c = classify_lines(spark.read.parquet(f"{sf001}/extract_lines.parquet"))
    counts = {r["status"]: r["count"] for r in c.groupBy("status").count().collect()}
    total = spark.read.parquet(f"{sf001}/extract_lines.parquet").count()
    assert sum(counts.values()) == total
    q = landing.malformed_line_quarantine(spark, sf001)
    assert q.columns == ["file_id", "line_no", "line", "reason"]
    assert q.count() == counts.get("rejected", 0)


def test_file_row_reconciliation_matches_brute_force(spark, odd):
    con = duck(odd)
    rows = con.execute("SELECT file_id, line_no, line FROM extract_lines").fetchall()
    parsed = parse_all(rows)
    loaded = dict(con.execute("SELECT file_id, count(*) FROM subscriber_rows GROUP BY 1").fetchall())
    expected = []
    for fid, declared in con.execute("SELECT file_id, declared_rows FROM landing_files").fetchall():
        acc = sum(1 for p in parsed.get(fid, []) if p[1] == "accepted")
        rej = sum(1 for p in parsed.get(fid, []) if p[1] == "rejected")
        ld = loaded.get(fid, 0)
        expected.append((fid, declared, ld, acc, rej, None if declared is None else declared == ld + acc))
    got = [tuple(r) for r in landing.file_row_reconciliation(spark, odd).collect()]
    assert normalise(got) == normalise(expected)


def test_zip_archives_bad_ones_skipped(spark, scratch):
    import zipfile

    from churnlake.sources.archives import read_zip_extracts

    # Made-up archives: one valid with a repeated member name, one that is not a zip at all.
    with zipfile.ZipFile(f"{scratch}/good.zip", "w") as z:
        z.writestr("crm_a/a.csv", "customerID,tenure,MonthlyCharges\r\n1,2,3.5\r\n2,x,1\n")
        z.writestr("crm_a/a.csv", "customerID,tenure\n9,9\n")
    with open(f"{scratch}/bad.zip", "wb") as f:
        f.write(b"PK\x03\x04 not really a zip")
    rows, bad = read_zip_extracts(spark, f"{scratch}/*.zip")
    got = sorted((r["file_name"], r["line_no"], r["customerID"], r["tenure"]) for r in rows.collect())
    assert got == [("crm_a/a.csv", 2, "1", 2), ("crm_a/a.csv", 2, "9", 9)]
    assert [r["archive_name"] for r in bad.collect()] == ["bad.zip"]


def test_random_records_round_trip(spark):
    """Records written by Python's csv module (quotes, doubled quotes, commas) parse back exactly."""
    import csv
    import io
    import random

    rng = random.Random(7)
    names = ["customerID", "gender", "Contract", "PaymentMethod", "Churn"]
    alphabet = ['a', 'B', ' ', ',', '"', '""', 'x y', '\t', 'é', '0']

    def value():
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6)))

    def fmt(fields):
        buf = io.StringIO()
        csv.writer(buf, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]), lineterminator="").writerow(fields)
        return buf.getvalue()

    rows, expected = [(1, 1, ",".join(names))], {}
    for no in range(2, 602):
        fields = [value() for _ in names]
        rows.append((1, no, fmt(fields)))
        expected[no] = [f if f != "" else None for f in fields]
    parsed = classify_lines(spark.createDataFrame(rows, "file_id long, line_no int, line string")).collect()
    seen = 0
    for r in parsed:
        if r["line_no"] == 1:
            continue
        line = rows[r["line_no"] - 1][2]
        if line == "" or line == rows[0][2]:
            continue
        assert r["status"] == "accepted", (line, r["reason"])
        assert [r[c] for c in names] == expected[r["line_no"]], line
        seen += 1
    assert seen > 500


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parser_matches_sql(spark, request, folder):
    from churnlake.plans import expected_sql as X
    from helpers import assert_same

    data_dir = request.getfixturevalue(folder)
    assert_same(landing.extract_csv_scan(spark, data_dir), data_dir, X.EXTRACT_CSV_SCAN)
    assert_same(landing.malformed_line_quarantine(spark, data_dir), data_dir, X.MALFORMED_LINE_QUARANTINE)
    assert_same(landing.file_row_reconciliation(spark, data_dir), data_dir, X.FILE_ROW_RECONCILIATION)


def test_scan_returns_rows_and_rejects(spark, sf001):
    from churnlake.sources.extract import scan_extracts

    lines = spark.read.parquet(f"{sf001}/extract_lines.parquet")
    rows, rejects = scan_extracts(lines)
    assert rows.count() == landing.extract_csv_scan(spark, sf001).count()
    assert rejects.columns == ["file_id", "line_no", "line", "reason"] and rejects.count() > 0


def test_quoted_fields_of_any_length(spark):
    rows = [(1, 1, "customerID,Churn"), (1, 2, '"' + "x" * 1_000_000 + '",No'), (1, 3, '"' + '""' * 500_000 + '",Yes'), (1, 4, '"' + "y" * 1_000_000)]
    got = classify_lines(spark.createDataFrame(rows, "file_id long, line_no int, line string")).orderBy("line_no").collect()
    assert [(r["status"], r["reason"], r["Churn"]) for r in got[1:]] == [("accepted", None, "No"), ("accepted", None, "Yes"), ("rejected", "unclosed_quote", None)]
    assert got[1]["customerID"] == "x" * 1_000_000 and got[2]["customerID"] == '"' * 500_000


def test_damaged_and_same_named_archives(spark, scratch):
    """The damage is made up for this test: one archive has bytes changed inside its member."""
    import os
    import random
    import zipfile

    from churnlake.sources.archives import read_zip_extracts

    for folder in ("one", "two", "bad"):
        os.makedirs(f"{scratch}/{folder}")
        with zipfile.ZipFile(f"{scratch}/{folder}/day.zip", "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr("a.csv", f"customerID,tenure\n{folder},1\n{folder},2".encode() + b"\n\xff,3")
            if folder == "bad":
                z.writestr("b.csv", random.Random(1).randbytes(5000).hex())
    with open(f"{scratch}/bad/day.zip", "r+b") as f:
        f.seek(1500)
        f.write(b"\xff" * 200)
    rows, bad = read_zip_extracts(spark, f"{scratch}/*/day.zip")
    got = sorted((r["archive_name"], r["customerID"], r["tenure"]) for r in rows.collect())
    assert got == sorted([("day.zip", name, n) for name in ("one", "two") for n in (1, 2)] + [("day.zip", "�", 3)] * 2)
    assert [r["archive"].endswith("bad/day.zip") for r in bad.collect()] == [True]
