"""Word statistics against a direct count; the tree is a proper, useful model."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from collocate.llm import suffix_tree_lm as lm


def invented_texts(n, seed=2):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["the", "ion", "er", "an", "st"]) for _ in range(rng.randrange(1, 5)))
    return [" ".join(word() for _ in range(rng.randrange(1, 60))) for _ in range(n)]


@pytest.mark.parametrize("share", [1e-6, 0.02])
def test_base_counts_match_direct_count(spark, share):
    texts = [None, "", "The THE é\té Z", *invented_texts(150)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, texts[7]), (7, texts[7]), (7, "other text"), (None, "the")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as score", "2 as word")
    got = lm.score_documents(docs, F.col("doc_id") % 5 != 1, frequent_share=share).collect()

    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = lambda t: [w.decode() for w in (t or "").translate(fold).encode().split()] + [None]
    counts = Counter(w for d, t in rows if d is not None and d % 5 != 1 for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((str(d), d is None or d % 5 == 1, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total,
                   round(sum(math.log10((counts[w] + .5) / (total + .5 * (distinct + 1))) for w in tokens(t)), 6))
                  for d, t in rows)
    assert sorted((str(r[0]), *r[1:5], round(r.base_score, 6)) for r in got) == want


def test_tree_predicts_unseen_text_better_than_word_counts(spark):
    # two invented languages: a word tells which one the next word is from
    texts = [t if i % 2 else t.replace("t", "z").replace("n", "m") for i, t in enumerate(invented_texts(600, 9))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = lm.score_documents(docs, F.col("doc_id") % 5 != 1, min_count=4).where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows) + 20


def direct_scores(train, texts, min_count, min_bits=30.0, discount=0.75):
    """Tree scores by walking down the contexts of every word, without hashing or tables."""
    lines = [["<", *t.split(), ">"] for t in train]
    counts = Counter(tuple(x[i:i + n]) for x in lines for n in range(1, lm.DEPTH + 2) for i in range(len(x) - n + 1))
    total = sum(len(x) - 1 for x in lines)
    mass = total + 0.5 * (sum(len(g) == 1 for g in counts) - 1 + 1)
    kept = {}

    def probability(context, word):
        if not context:
            return (counts[word,] + 0.5) / mass
        before = probability(context[1:], word)
        if context not in kept:
            return before
        left, own = kept[context]
        return own.get(word, left * before)

    listed = {}
    for gram, n in counts.items():
        if len(gram) > 1 and n >= min_count:
            listed.setdefault(gram[:-1], {})[gram[-1]] = n
    for context in sorted(listed, key=len):
        words, times = listed[context], counts[context]
        own = {w: (n - discount) / times for w, n in words.items()}
        before = {w: probability(context[1:], w) for w in words}
        rest, rest_before = max(1 - sum(own.values()), 1e-3), max(1 - sum(before.values()), 1e-3)
        bits = sum(n * math.log2(own[w] / before[w]) for w, n in words.items())
        if bits + (times - sum(words.values())) * math.log2(rest / rest_before) >= min_bits:
            scale = min(1, 1 / (sum(own.values()) + rest))
            kept[context] = rest * scale / rest_before, {w: p * scale for w, p in own.items()}
    assert {len(c) for c in kept} == {1, 2, 3}
    return [sum(math.log10(probability(tuple(x[max(i - lm.DEPTH, 0):i]), x[i])) for i in range(1, len(x)))
            for x in (["<", *t.split(), ">"] for t in texts)]


@pytest.mark.parametrize("held", [2_000_000, 100, 0])
def test_tree_scores_match_direct_scores(spark, held):
    rng = random.Random(3)
    phrases = ["a b c d e", "b c a", "x b c f", "d d", "e a b c g"]
    texts = [" ".join(rng.choice(phrases) for _ in range(rng.randrange(12))) for _ in range(200)] + ["new words b c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm.score_documents(docs, F.col("doc_id") % 5 != 0, held=held).collect()}
    want = direct_scores([t for i, t in enumerate(texts) if i % 5], texts, 10)
    assert [got[i] for i in range(len(texts))] == pytest.approx(want, abs=1e-6)


def test_unrelated_text_drops_no_context(spark):
    texts = ["a b c d"] * 12 + ["c a", "b d", "d a b"] * 40
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    other = spark.createDataFrame([(f"z{i} y{i}",) for i in range(20_000)], "text string")
    words = lambda d: lm.word_counts(d).selectExpr("word as gram", "count", "count / 1e5 as p").union(
        spark.createDataFrame([(1, 132, 1e-3), (2, 132, 1e-3)], "gram long, count long, p double"))
    keys = lambda d, n: {r.key for r in lm.grow(d, words(d), n).collect()}
    few = keys(docs, 500)
    assert few and few <= keys(docs.union(other), 60_500)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert all(math.isfinite(r.score) for r in lm.score_documents(docs, F.lit(False)).collect())
    assert lm.score_documents(docs.limit(0), F.lit(True)).count() == 0
