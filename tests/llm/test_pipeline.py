"""The whole corpus pipeline on odd and on empty tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_on_odd_documents(spark, odd_dir):
    found = corpus_pipeline.run(spark, odd_dir)
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert found.select("doc_id").distinct().join(documents, "doc_id", "left_anti").isEmpty()
    assert 0.3 < found.select("doc_id").distinct().count() / documents.count() < 1
    ends = found.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert ends.filter("length <> end or end > 2048").isEmpty()


def test_pipeline_on_empty_tables(spark, odd_dir, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
