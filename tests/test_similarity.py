"""Similar words and word vectors against dense matrices of the same scores."""

from __future__ import annotations

import random

import numpy as np
import pytest

from collocate.operators.similarity import similar_words
from collocate.operators.word_vectors import word_vectors

SCHEMA = "decade int, w1 string, w2 string, pmi double"


def made_up_scores(decades=(1950, 1960), words=70, pairs=600):
    """Random pair scores in which the word w00 is a partner of nearly all others."""
    rng = random.Random(3)
    found = {}
    for decade in decades:
        for _ in range(pairs):
            a, b = sorted(f"w{min(rng.randrange(words), rng.randrange(words)):02d}" for _ in range(2))
            found[decade, a, b] = round(rng.uniform(-1, 6), 3)
        for i in range(1, words - 5):
            found[decade, "w00", f"w{i:02d}"] = rng.choice([1.0, 2.5])
    return [(*key, value) for key, value in found.items()]


def dense(rows):
    words = sorted({w for r in rows for w in r[1:3]})
    at = {w: i for i, w in enumerate(words)}
    matrix = np.zeros((len(words), len(words)))
    for _, a, b, pmi in rows:
        matrix[at[a], at[b]] = matrix[at[b], at[a]] = max(pmi, 0)
    return at, matrix


@pytest.mark.parametrize("block_entries", [1_000_000, 150])
def test_most_similar_words_equal_a_full_comparison(spark, block_entries):
    rows = made_up_scores() + [(1970, "a", "a", 1.0), (1970, "b", "c", -1.0)]
    got = {}
    for r in similar_words(spark.createDataFrame(rows, SCHEMA), 7, block_entries).collect():
        got.setdefault((r.decade, r.word), {})[r.rank] = (r.other, r.similarity)
    expected = 0
    for decade in (1950, 1960, 1970):
        at, matrix = dense([r for r in rows if r[0] == decade])
        length = np.linalg.norm(matrix, axis=1)
        scaled = matrix / np.where(length > 0, length, 1)[:, None]
        cosine = scaled @ scaled.T
        np.fill_diagonal(cosine, 0)
        for word, i in at.items():
            best = [c for c in sorted(cosine[i], reverse=True)[:7] if c > 0]
            found = got.get((decade, word), {})
            expected += bool(best)
            assert sorted(found) == list(range(1, len(best) + 1))
            assert len({other for other, _ in found.values()}) == len(best)
            for rank, (other, similarity) in found.items():
                assert similarity == pytest.approx(best[rank - 1]) == pytest.approx(cosine[i, at[other]])
    assert expected == len(got)


def test_vectors_keep_most_of_the_matrix(spark):
    rows = made_up_scores(decades=(0,), words=90, pairs=900)
    found = {r.word: r.vector for r in word_vectors(spark.createDataFrame(rows, SCHEMA), 10, block_entries=300).collect()}
    at, matrix = dense(rows)
    vectors = np.array([found[w] for w in at])
    assert vectors.shape == (len(at), 10)
    assert np.abs(vectors.T @ vectors - np.eye(10)).max() < 1e-4
    best = np.sort(np.linalg.eigvalsh(matrix) ** 2)[-10:].sum()
    assert 0.95 * best <= ((matrix @ vectors) ** 2).sum() <= best * (1 + 1e-9)


def test_vectors_of_few_words_and_of_none(spark):
    table = spark.createDataFrame([(0, "a", "b", 2.0), (0, "b", "c", -1.0), (0, "d", "d", 1.0)], SCHEMA)
    vectors = np.array([r.vector for r in word_vectors(table).collect()])
    assert vectors.shape == (4, 4) and np.abs(vectors.T @ vectors - np.eye(4)).max() < 1e-4
    assert word_vectors(table.where("false")).count() == 0
    assert similar_words(table.where("false"), 5).count() == 0
