"""Reading extract CSV files as the raw stage does: header line, inferred types.

Every file's own header names its columns: files are grouped by their header line, each
group is read with one ``spark.read.csv`` (header, schema inference), and the groups are
combined by column name. Headers and inference each cost a pass over the files; the
declared-schema parser in ``extract`` is the production path.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.sources.files import subfolders


def files_by_header(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The CSV files of a folder, by the first line of each that isn't blank."""
    lines = spark.read.text(folder).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("place")
    )
    # A file's first lines lie in its first block, where places rise.
    headers = lines.where((F.col("start") == 0) & (F.trim("value") != "")).groupBy("file").agg(F.min_by("value", "place").alias("header"))
    groups = defaultdict(list)
    for row in headers.orderBy("file").collect():
        groups[row["header"]].append(unquote(row["file"]))
    return groups


def read_csv_inferred(spark: SparkSession, root: str) -> DataFrame:
    """All CSV files below ``root``'s system folders, with inferred types and the system name."""
    frames = []
    for folder in subfolders(spark, root):
        for files in files_by_header(spark, folder).values():
            df = spark.read.csv(files, header=True, inferSchema=True)
            frames.append(df.withColumn("source_folder", F.lit(folder.rstrip("/").rsplit("/", 1)[-1])))
    if not frames:
        raise FileNotFoundError(f"no CSV files in system folders under {root}")
    return union_as_text_on_conflict(frames)


def union_as_text_on_conflict(frames: list[DataFrame]) -> DataFrame:
    """Union by name; a column inferred with different types in different frames becomes text.

    Without this, union coercion would cast one system's text values to
    another system's numeric type and fail on values such as a repeated
    header.
    """
    types: dict[str, set] = {}
    for df in frames:
        for name, dtype in df.dtypes:
            types.setdefault(name, set()).add(dtype)
    mixed = {name for name, ts in types.items() if len(ts) > 1}
    aligned = [df.withColumns({c: F.col(c).cast("string") for c in df.columns if c in mixed}) for df in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), aligned)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A headered CSV file or folder: declared types when given, else inferred from the values."""
    reader = spark.read.option("header", True)
    return reader.schema(schema).csv(path) if schema is not None else reader.option("inferSchema", True).csv(path)
