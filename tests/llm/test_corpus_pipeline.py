"""The whole pipeline on small tables; credentials in them are made up."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_decision_takes_effect(spark, tmp_out):
    rng = random.Random(3)
    text = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    item, copied = text(30), text(120)
    rows = [(0, text(90)), (1, "too short"), (2, copied), (3, copied + " end"), (4, text(60) + " " + item),
            (5, text(70) + " password = hunter22x"), (6, None), (0, None)]
    rows.append(rows[0])
    docs = spark.createDataFrame([(d, t, "en", "s", len(t or "")) for d, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_out}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_out}/benchmark.parquet")
    result = {r.doc_id: r for r in corpus_pipeline.run(spark, tmp_out).collect()}
    assert sorted(result) == [0, 2, 5]
    assert all(r.exact and r.n_tokens == len(r.token_ids) > 0 for r in result.values())


def test_documents_of_the_corpus(spark, data_root):
    path = f"{data_root}/sf0.001"
    result = corpus_pipeline.run(spark, path)
    assert 0 < result.count() <= spark.read.parquet(f"{path}/documents.parquet").count()
    assert result.where("not exact").count() == 0


def test_a_task_needs_one_python_process(spark):
    docs = spark.createDataFrame([(1, "some text", "en", "s")], "doc_id long, text string, lang string, source string")
    encoded = corpus_pipeline.encode_text(spark, docs, "")
    assert encoded._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert encoded.first().exact
