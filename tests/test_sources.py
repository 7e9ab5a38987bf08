"""CSV files with headers of their own, unreadable archives, and exports that fail."""

import os
import zipfile

import pytest
from churnlake.sources.archives import read_zip_extracts
from churnlake.sources.csv_files import read_csv_inferred


def test_each_file_is_read_by_its_own_header(spark, scratch):
    folder = os.path.join(scratch, "crm a")
    os.makedirs(folder)
    for name, text in {"1.csv": "id,months\nx,3\n", "2.csv": "\nmonths,id\n4,y\n", "3 +.csv": "id,months,region\nz,5,north\n", "4.csv": ""}.items():
        with open(os.path.join(folder, name), "w") as file:
            file.write(text)
    rows = {r.id: (r.months, r.region, r.source_folder) for r in read_csv_inferred(spark, scratch).collect()}
    assert rows == {"x": (3, None, "crm a"), "y": (4, None, "crm a"), "z": (5, "north", "crm a")}


def test_any_unreadable_archive_is_reported(spark, scratch):
    # Made-up archives: one good, one with damaged LZMA data, one with a member name that isn't UTF-8.
    from churnlake.schema import SUBSCRIBER_COLUMNS

    text = ",".join(SUBSCRIBER_COLUMNS) + "\n" + ",".join("1111-AAAAA" if c == "customerID" else "" for c in SUBSCRIBER_COLUMNS) + "\n"
    for name, method in (("good.zip", zipfile.ZIP_STORED), ("lzma.zip", zipfile.ZIP_LZMA), ("name.zip", zipfile.ZIP_STORED)):
        with zipfile.ZipFile(os.path.join(scratch, name), "w", method) as archive:
            archive.writestr("é.csv" if name == "name.zip" else "a.csv", text)
    for name, old, new in (("lzma.zip", None, None), ("name.zip", "é".encode(), b"\xff\xfe")):
        path = os.path.join(scratch, name)
        with open(path, "rb") as file:
            data = file.read()
        with open(path, "wb") as file:
            file.write(data.replace(old, new) if old else data[:45] + b"\xff" * 20 + data[65:])
    rows, bad = read_zip_extracts(spark, f"{scratch}/*.zip")
    assert [r.archive_name for r in rows.collect()] == ["good.zip"]
    assert {r.archive_name for r in bad.collect()} == {"lzma.zip", "name.zip"}
