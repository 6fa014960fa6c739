"""The corpus pipeline end to end on a small dataset."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    encoded = corpus_pipeline.run(spark, small_dir)
    kept = encoded.join(docs, "doc_id")
    assert 0.5 * docs.count() < encoded.count() == kept.count() < docs.count()
    assert encoded.where("n_tokens = 0 OR n_tokens <> size(token_ids)").count() == 0


def test_copies_that_share_four_fifths_go(spark):
    text = [f"w{i}" for i in range(104)]
    edited = ["new" if i in (30, 60) else w for i, w in enumerate(text)]  # 90 of 110 shingles in common
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(edited)), (3, "other")], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()) == [1, 3]
