"""The stages keep what they should and hand on the columns of the documents table."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline
from featurelab.llm import words


def test_stages_on_odd_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        before = len(ids)
        after = stage(spark, docs, odd)
        if name != "mix":
            assert after.columns == docs.columns
            docs = spark.createDataFrame(after.collect(), after.schema)
            ids = {r.doc_id for r in docs.select("doc_id").collect()}
            assert 0.8 * before < len(ids) <= before
        else:
            assert {r.doc_id for r in after.collect()} <= ids


def test_one_whole_copy_of_each_group_is_left(spark, odd):
    """Copies and near copies lose no lines before one of them is chosen.  The texts are made up."""
    def text(seed: int, lines: int = 20) -> list[str]:
        return [" ".join(f"word{(seed * 31 + line * 7 + k * k) % 997}" for k in range(12)) for line in range(lines)]

    exact, near = text(1), text(2)
    rows = [(i, "\n".join(exact)) for i in range(4)]
    rows += [(10 + i, "\n".join(near[:3 + i] + [f"a line of copy number {i} alone"] + near[4 + i:])) for i in range(4)]
    notice = "this notice stands at the foot of many pages"
    rows += [(20 + i, "\n".join([*text(10 + i, 5), notice])) for i in range(4)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for name, stage in corpus_pipeline.STAGES[1:3]:
        docs = spark.createDataFrame(stage(spark, docs, odd).collect(), docs.schema)
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(kept) == [0, 10, 20, 21, 22, 23]
    assert kept[0] == dict(rows)[0] and kept[10] == dict(rows)[10]
    assert [notice in kept[i] for i in range(20, 24)] == [False, False, False, True]
