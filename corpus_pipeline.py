"""From raw documents to token files for training.

Each stage takes (spark, documents, data folder) and returns the documents it keeps;
the last returns where each document's tokens lie. Between stages the documents are
written to the session's shared folder, so a lost executor costs at most one stage's
tasks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.compression_rules import keep_good
from churnlake.llm.decontamination import drop_contaminated
from churnlake.llm.simhash_dedup import drop_near_duplicates
from churnlake.llm.source_mix import in_mixed_order
from churnlake.llm.staging import staged, unused
from churnlake.llm.token_blocks import tokenized
from churnlake.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or no prose."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put documents into an order that mixes sources by weight, using small sources more than once."""
    return in_mixed_order(docs)


def file_place(name: Column) -> Column:
    """What sorts files as they were written, by the number in their names, however many digits it has."""
    return F.concat(F.lpad(F.regexp_extract(name, r"^part-(\d+)", 1), 20, "0"), name)


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files in the order in which the documents are stored, or by id if they come from no file."""
    try:
        file, row = unused(docs, "file"), unused(docs, "row")
        stored = docs.selectExpr("*", f"_metadata.file_name AS {file}", f"_metadata.row_index AS {row}")
        stored = stored.withColumn(file, file_place(F.col(file)))
        return tokenized(stored, order=(file, row))
    except AnalysisException:
        return tokenized(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
    ("token_files", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
