"""Reading subscriber extracts straight from zip archives, many archives at once.

Spark's ``binaryFile`` source yields one row per archive (a zip cannot be
split, so an archive is the unit of parallelism, up to 2 GB each). A
vectorised ``mapInArrow`` step opens each archive with Python's zipfile and
streams out numbered lines of every member into a staged table, so each archive
is opened once. Members are then parsed with the same distributed rules as
extract lines, keyed by (archive path, member). An archive that cannot be read
to its end yields an error row and is left out as a whole; the others still load.
"""

from __future__ import annotations

import io
import logging
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.session import new_work_dir
from churnlake.sources import extract

log = logging.getLogger(__name__)

MEMBER_LINES_SCHEMA = "archive string, member int, file_name string, line_no int, line string, error string"
_ARROW_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("member", pa.int32()),
        ("file_name", pa.string()),
        ("line_no", pa.int32()),
        ("line", pa.string()),
        ("error", pa.string()),
    ]
)
_CHUNK = 50_000


def _batch(archive: str, member: int | None, name: str | None, first: int | None, lines: list, error: str | None = None) -> pa.RecordBatch:
    n = len(lines)
    numbers = [None] * n if first is None else range(first, first + n)
    columns = ([archive] * n, [member] * n, [name] * n, numbers, lines, [error] * n)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW_SCHEMA)], schema=_ARROW_SCHEMA)


def _unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Member lines of every archive in the input batches, in chunks; bytes that aren't UTF-8 become replacement characters."""
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for index, info in enumerate(archive.infolist()):
                        if info.is_dir():
                            continue
                        first, lines = 1, []
                        for raw in archive.open(info):
                            lines.append(raw.removesuffix(b"\n").decode("utf-8", "replace"))
                            if len(lines) == _CHUNK:
                                yield _batch(path, index, info.filename, first, lines)
                                first, lines = first + _CHUNK, []
                        yield _batch(path, index, info.filename, first, lines)
            except Exception as exc:  # each codec and each kind of damage raises its own
                yield _batch(path, None, None, None, [None], f"{type(exc).__name__}: {exc}")


def member_lines(spark: SparkSession, archive_glob: str) -> DataFrame:
    """Numbered lines of every member of every archive matching the path glob, staged in the shared folder."""
    archives = spark.read.format("binaryFile").load(archive_glob).select("path", "content")
    staged = new_work_dir(spark, "archive-lines")
    archives.mapInArrow(_unzip, MEMBER_LINES_SCHEMA).write.parquet(staged)
    return spark.read.schema(MEMBER_LINES_SCHEMA).parquet(staged)


KEYS = ["archive", "member", "file_name"]


def read_zip_extracts(spark: SparkSession, archive_glob: str) -> tuple[DataFrame, DataFrame]:
    """(accepted subscriber rows, unreadable archives) of the archives at ``archive_glob``.

    Rows carry archive_name, file_name (the member name), line_no, the 21
    subscriber columns and region_code. A member name repeated within one
    archive is read once per occurrence. Unreadable archives are also logged.
    """
    lines = member_lines(spark, archive_glob)
    bad = lines.where(F.col("error").isNotNull()).select("archive", "error")
    for path, error in bad.toLocalIterator():
        log.warning("archive %s skipped: %s", path, error)
    # An archive that fails part-way is skipped whole, including lines read before the failure.
    good = lines.where(F.col("error").isNull()).drop("error").join(bad.select("archive"), "archive", "left_anti")
    rows = extract.accepted_rows(extract.classify_lines(good, KEYS), KEYS)
    name = F.substring_index("archive", "/", -1).alias("archive_name")
    return rows.select(name, "file_name", "line_no", *extract.EXTRACT_COLUMNS), bad.select(name, "archive", "error")
