"""The whole pipeline over real texts with nulls, repeated rows and ids, and over no documents at all."""

import os
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline

from ..conftest import data_dir


def tables(spark, folder, documents):
    documents.write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        os.symlink(f"{data_dir('sf0.001')}/{name}.parquet", f"{folder}/{name}.parquet")
    return str(folder)


def test_odd_rows_pass_all_stages(spark, tmp_path):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    odd = docs.limit(3).withColumns({"text": F.lit(None).cast("string"), "source": F.lit(None).cast("string")})
    (tmp_path / "odd").mkdir()
    pieces = corpus_pipeline.run(spark, tables(spark, tmp_path / "odd", docs.union(docs.limit(20)).union(odd)))
    ends = Counter(r.doc_id for r in pieces.collect() if r.start + r.length == r.doc_tokens)
    assert 100 < len(ends) < docs.count() and set(ends) <= {r.doc_id for r in docs.collect()}
    assert max(ends.values()) <= 2
    (tmp_path / "none").mkdir()
    assert corpus_pipeline.run(spark, tables(spark, tmp_path / "none", docs.limit(0))).count() == 0
