"""The stages keep the documents' columns and their decisions take effect."""

from __future__ import annotations

import os

import corpus_pipeline
from corpus_rows import SCHEMA, prose


def test_stages_act_on_what_the_stage_before_kept(spark, tmp_path):
    texts = [prose(i, 150) for i in range(120)]
    texts += [texts[0].replace(" ", "  "), texts[1] + " more", "too short"]
    rows = [(i, t, "en", f"s{i % 4}", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 120, 3)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{n}")
        docs = spark.read.parquet(f"{tmp_path}/{n}")
        ids.append([r.doc_id for r in docs.select("doc_id").collect()])
        assert n == len(corpus_pipeline.STAGES) - 1 or set(docs.columns) == {"doc_id", "text", "lang", "source", "n_chars"}
    assert 122 not in ids[0] and len(ids[0]) >= 114
    assert not {0, 120} <= set(ids[1]) and not {1, 121} <= set(ids[2])
    assert set(ids[3]) <= set(ids[2]) and len(ids[3]) > len(set(ids[3])) and sorted(ids[4]) == sorted(ids[3])


def test_copy_with_a_longer_addition_goes(spark):
    text = prose(1, 150)
    rows = [(1, text), (2, f"{text} {prose(2, 24)}"), (3, f"{text} {prose(3, 60)}")]  # 0.86 and 0.71 of the shingles in common
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [1, 3]


def test_run_returns_token_ids_and_leaves_no_other_copies(spark, tmp_path, monkeypatch):
    for name, count in (("some", 60), ("none", 0)):
        made, root = [], f"{tmp_path}/{name}"
        monkeypatch.setattr(corpus_pipeline, "scratch_path", lambda spark, label, made=made, root=root: made.append(f"{root}/shoplake/{label}") or made[-1])
        rows = [(i, prose(i, 80), "en", f"s{i % 2}", 400) for i in range(count)]
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
        spark.createDataFrame([(i, 1, 0) for i in range(0, count, 3)], "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
        tokens = corpus_pipeline.run(spark, root).collect()
        assert all(len(r.ids) == r.n_tokens > 80 for r in tokens) and bool(tokens) == bool(count)
        assert [os.path.exists(path) for path in made] == [False] * 4 + [True]
