"""Stages of the corpus pipeline on small rows with odd ids. All texts are made up."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_operators import prose


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    copied, other, unnamed = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(5, copied), (5, copied), (3, copied), (7, other), (7, copied), (None, unnamed), (None, unnamed), (None, other), (8, ""), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, copied), (7, other), (None, unnamed), (8, ""), (9, None)], key=str)
