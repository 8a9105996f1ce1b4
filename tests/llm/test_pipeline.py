"""The stages from raw documents to packed sequences, run one after another."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa

import corpus_pipeline
from posttone.session import run_id, work_dir


def test_sequences_are_gapless_and_hold_only_given_documents(spark, sf001):
    given = {r[0] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id").collect()}
    rows = corpus_pipeline.run(spark, sf001).select("doc_id", "sequence_id", "offset", "length").collect()
    places = defaultdict(list)
    for row in rows:
        places[row.sequence_id].append((row.offset, row.length))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    packed = {r.doc_id for r in rows}
    assert packed <= given and len(packed) > len(given) / 2


def test_no_documents_give_no_sequences(spark, sf001):
    folder = work_dir(spark, "tests", run_id())
    spark.read.parquet(f"{sf001}/documents.parquet").limit(0).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_texts_go_to_python_workers_in_small_batches(spark):
    docs = spark.createDataFrame([(1, "a made-up text")], "doc_id long, text string")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    for stage in (corpus_pipeline.one_of_each_group, corpus_pipeline.new_passages):
        spark.conf.set(setting, "10000")
        try:
            stage(spark, docs, "")
            sizes = spark.range(1200).coalesce(1).mapInArrow(_batch_rows, "rows long").collect()
        finally:
            spark.conf.set(setting, before)
        assert sum(r.rows for r in sizes) == 1200
        assert max(r.rows for r in sizes) <= 500


def _batch_rows(batches):
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows]})
