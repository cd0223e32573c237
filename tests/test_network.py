"""Central words, triangles and communities against direct computations."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from collocate.operators import joins, network
from collocate.operators.graph import connected_components
from collocate.operators.network import central_words, word_communities, word_senses, word_triangles

SCHEMA = "decade int, w1 string, w2 string, pmi double"


def planted_groups(sizes, inside=0.7, between=0.02):
    """Made-up scores: strong links inside groups of words, few weak ones between them."""
    rng = random.Random(11)
    words = [f"g{g}w{i:02d}" for g, size in enumerate(sizes) for i in range(size)]
    rows = [(1950, a, b, rng.uniform(1, 3)) for a, b in itertools.combinations(words, 2)
            if rng.random() < (inside if a[:2] == b[:2] else between)]
    return rows + [(1950, words[0], words[0], 5.0), (1950, "lone", "other", -1.0), (1960, "x", "y", 0.5)]


@pytest.fixture(params=["broadcast", "shuffled"])
def scores(spark, request):
    spark.conf.set(joins.MAX_BROADCAST_BYTES_CONF, "64000000" if request.param == "broadcast" else "0")
    yield planted_groups([14, 11, 9])
    spark.conf.unset(joins.MAX_BROADCAST_BYTES_CONF)


def neighbours(rows, decade):
    near = {}
    for d, a, b, pmi in rows:
        if d == decade and a != b and pmi > 0:
            near.setdefault(a, {})[b] = near.setdefault(b, {})[a] = pmi
    return near


def test_importance_and_triangles(spark, scores):
    table = spark.createDataFrame(scores, SCHEMA)
    central = {(r.decade, r.word): r for r in central_words(table).collect()}
    triangles = {(r.decade, r.word): r for r in word_triangles(table).collect()}
    expected = 0
    for decade in (1950, 1960):
        near = neighbours(scores, decade)
        rank = dict.fromkeys(near, 1 / len(near))
        for _ in range(150):
            rank = {w: 0.15 / len(near) + 0.85 * sum(rank[v] * x / sum(near[v].values()) for v, x in near[w].items()) for w in near}
        for word, partners in near.items():
            expected += 1
            row = triangles[decade, word]
            linked = sum(b in near[a] for a, b in itertools.combinations(partners, 2))
            assert central[decade, word].importance == pytest.approx(rank[word], rel=1e-3)
            assert central[decade, word].links == row.partners == len(partners) and row.triangles == linked
            pairs = len(partners) * (len(partners) - 1) / 2
            assert row.clustering == (pytest.approx(linked / pairs) if pairs else None)
    assert len(central) == len(triangles) == expected


def test_planted_communities_are_found(spark):
    rows = planted_groups([14, 11, 9])
    table = spark.createDataFrame(rows, SCHEMA)
    found = sorted(tuple(r) for r in word_communities(table).collect())
    assert found == sorted([(1950, w, w[:2] + "w00", {"0": 14, "1": 11, "2": 9}[w[1]]) for w in neighbours(rows, 1950)]
                           + [(1960, "x", "x", 2), (1960, "y", "x", 2)])
    assert found == sorted(tuple(r) for r in word_communities(table.repartition(5)).collect())
    assert word_communities(table.where("false")).count() == 0 and central_words(table.where("false")).count() == 0


def test_circles_of_partners(spark, scores):
    got = {(r.decade, r.word, r.partner): (r.circle, r.size) for r in word_senses(spark.createDataFrame(scores, SCHEMA)).collect()}
    want = {}
    for decade in (1950, 1960):
        near = neighbours(scores, decade)
        for word, partners in near.items():
            left = set(partners)
            while left:
                circle, reach = set(), {min(left)}
                while reach:
                    circle |= reach
                    reach = {b for a in reach for b in near[a] if b in partners} - circle
                left -= circle
                want |= {(decade, word, p): (min(circle), len(circle)) for p in circle}
    assert got == want


def test_circles_exchange_numbers_instead_of_words(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(network, "connected_components", lambda edges: seen.append(edges.dtypes) or connected_components(edges))
    rows = word_senses(spark.createDataFrame(planted_groups([4, 3]), SCHEMA)).collect()
    assert rows and seen == [[("src", "bigint"), ("dst", "bigint")]]


def test_communities_exchange_numbers_instead_of_words(spark, monkeypatch):
    seen, move = [], network._move_words
    monkeypatch.setattr(network, "_move_words", lambda links, *more: seen.append(dict(links.dtypes)) or move(links, *more))
    table = spark.createDataFrame(planted_groups([6, 5]), SCHEMA)
    found = sorted(tuple(r) for r in word_communities(table).collect())
    assert seen and all(kinds["word"] == kinds["other"] == "bigint" for kinds in seen)
    # communities that do not fit a broadcast reach the words another way, with the same result
    monkeypatch.setattr(network, "is_small", lambda table: False)
    assert found == sorted(tuple(r) for r in word_communities(table).collect())
