from pyspark.sql import functions as F

import corpus_pipeline
from churnlake.llm.decontamination import plain
from churnlake.llm.simhash_dedup import fingerprint


def test_stages_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    benchmark = [plain(t) for (t,) in spark.read.parquet(f"{sf001}/benchmark.parquet").select("text").collect()]
    from churnlake.llm.staging import staged

    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, columns = {r.doc_id for r in docs.select("doc_id").collect()}, docs.columns
        docs = staged(stage(spark, docs, sf001), name)
        after = docs.select("doc_id", "text").collect()
        assert docs.columns == columns and {r.doc_id for r in after} <= before
        if name == "near_duplicates":
            prints = [fingerprint(r.text) for r in after]
            assert min((a ^ b).bit_count() for i, a in enumerate(prints) for b in prints[:i]) > 2
        if name == "decontamination":
            assert not any(b in plain(r.text) for r in after for b in benchmark)
        if name == "source_mix":
            assert {r.doc_id for r in after} == before
            order = [r.doc_id for r in after]
    rows = sorted(corpus_pipeline.token_files(spark, docs, sf001).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == order


def test_empty_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
    assert docs.count() == 0


def test_files_keep_their_order_beyond_five_digits(spark):
    numbered = spark.range(99_990, 100_011).selectExpr("id", "concat('part-', lpad(id, greatest(5, length(id)), '0'), '-x.snappy.parquet') AS name")
    rows = numbered.orderBy(corpus_pipeline.file_place(F.col("name"))).collect()
    assert [r.id for r in rows] == list(range(99_990, 100_011))
