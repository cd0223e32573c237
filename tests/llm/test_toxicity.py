"""Toxicity scores on invented sentences; the insults are made-up words."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from collocate.llm.toxicity import Landmarks, score_toxicity

INSULTS = ["grobnak", "flurzit", "wexopod"]


def test_gaps_keep_words_close():
    marks = Landmarks.of([b"grobnak", b"flurzit"])
    words = [b"grobnak", b"GROBNAK", b"gr*obnak", b"grobnk", b"flower"]
    ends = np.cumsum([len(w) for w in words])
    near, close = marks.similarity(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends)
    assert near.tolist() == [0, 1, 2, 3]
    assert close[:2, 0].min() > 0.95 and close[2:, 0].min() > 0.5 and close[:, 1].max() == 0


def test_kernel_of_repetitive_words_stays_within_one():
    words = [b"hahaha", b"ha" * 500, b"grobnak"]
    ends = np.cumsum([len(w) for w in words])
    near, close = Landmarks.of(words).similarity(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends)
    assert near.tolist() == [0, 1, 2]
    assert np.allclose(np.diag(close), 1, atol=1e-4) and close.max() < 1.0001


def test_held_out_accuracy(spark):
    rng = random.Random(12)
    rows, labels = [(9000, None), (9001, ""), (None, "grobnak")], []
    for d in range(600):
        words = ["".join(rng.choice(["ta", "le", "mi", "so"]) for _ in range(rng.randrange(1, 5)))
                 for _ in range(rng.randrange(5, 80))]
        toxic = int(d % 4 == 0)
        if toxic:
            insult = rng.choice(INSULTS)
            at = rng.randrange(2, 5)
            words[rng.randrange(len(words))] = insult[:at] + "-" + insult[at:] if d % 8 == 0 else insult
        rows.append((d, " ".join(words)))
        labels.append((d, toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as score")
    truth = spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = score_toxicity(docs, truth, F.col("doc_id") % 5 != 0).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.held_out and r.doc_id is not None and r.doc_id < 600]
    right = sum(r.predicted == int(r.doc_id % 4 == 0) for r in held)
    assert right >= 0.95 * len(held)
    assert score_toxicity(docs.limit(0), truth, F.lit(True)).count() == 0
    assert score_toxicity(docs, truth.limit(0), F.lit(True)).count() == len(rows)


def test_scores_follow_the_true_share_of_toxic_documents(spark):
    # one in 20 is toxic; all of those and a quarter of the clean ones hold the insult
    rows = [(d, "ta le mi so " + ("grobnak" if d % 20 == 0 or d % 4 == 1 else "tale")) for d in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    truth = spark.createDataFrame([(d, int(d % 20 == 0)) for d, _ in rows], "doc_id long, toxic int")
    scored = score_toxicity(docs, truth, F.lit(True), sample=200).collect()
    assert not any(r.predicted for r in scored)
    assert abs(sum(r.score for r in scored) / len(scored) - 0.05) < 0.02
