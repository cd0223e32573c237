"""Score ranges against many independent redraws of a small made-up corpus."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np

from collocate.operators.confidence import FEW, pack, pmi_ranges, poisson_weights, unpack


def test_weights_are_poisson():
    weights = poisson_weights(np.arange(20000) * 7919, 20)
    assert (weights[:, 0] == 1).all()
    drawn = weights[:, 1:]
    assert abs(drawn.mean() - 1) < 0.01 and abs(drawn.var() - 1) < 0.02
    assert abs((drawn == 0).mean() - math.exp(-1)) < 0.005
    assert abs(np.corrcoef(drawn[:, 0], drawn[:, 1])[0, 1]) < 0.03


def test_packed_counts_are_small_and_exact():
    rng = np.random.default_rng(2)
    sizes, most = [1, 3, FEW, FEW + 1, 50, 20, 9000], [9, 2**40, 5, 1, 90, 2**33, 3]
    keys = [np.column_stack([rng.integers(-2**63, 2**63 - 1, n), rng.integers(1, m + 1, n)]) for n, m in zip(sizes, most, strict=True)]
    want = np.array([(poisson_weights(k[:, 0].copy(), 160) * k[:, 1:]).sum(axis=0) for k in keys])
    packed = [pack(k, 160) for k in keys]
    assert (unpack(packed, np.arange(len(keys)), 160) == want).all()
    assert (unpack(packed, np.array([0, 0, 1, 1, 1, 2, 2]), 160) == np.add.reduceat(want, [0, 2, 5])).all()
    # a rare pair takes the room of its n-grams, not of 161 counts
    assert len(packed[0]) == 17 and len(packed[3]) == 162


def test_ranges_hold_the_stated_share_of_redraws(spark):
    rng = random.Random(4)
    words = ["ash", "birch", "cedar", "elm", "fir", "oak", "pine", "yew"]
    ngrams = [(f"{a} {b} the {i}", 1950 + 10 * (i % 2), rng.randrange(1, 40)) for i in range(140)
              for a, b in [rng.choices(words, k=2)]]
    table = spark.createDataFrame(ngrams + ngrams[:5], "ngram string, decade int, occurrences long").repartition(3)
    got = {(r.decade, r.w1, r.w2): r for r in pmi_ranges(table, ["the"]).collect()}
    again = {(r.decade, r.w1, r.w2): r for r in pmi_ranges(table.repartition(6), ["the"]).collect()}
    assert got == again

    weights = np.random.default_rng(1).poisson(1, (140, 4000))
    weights[:, 0] = 1
    pairs, ends, totals = defaultdict(int), defaultdict(int), defaultdict(int)
    for i, (ngram, decade, occurrences) in enumerate(ngrams + ngrams[:5]):
        a, b = sorted(ngram.split()[:2])
        count = weights[i % 140] * occurrences
        pairs[decade, a, b] += count
        ends[decade, a] += count
        ends[decade, b] += count
        totals[decade] += count
    assert set(got) == set(pairs)
    good = 0
    for (decade, a, b), count in pairs.items():
        with np.errstate(divide="ignore", invalid="ignore"):
            x = np.where(count > 0, np.log(count * totals[decade] / ends[decade, a] / ends[decade, b]), -np.inf)
        row = got[decade, a, b]
        assert abs(row.pmi - x[0]) < 1e-9 and row.upper is not None
        x, low = np.round(x[1:], 6), -np.inf if row.lower is None else round(row.lower, 6)
        high = round(row.upper, 6)
        good += ((x < low).mean() <= 0.1 and (x <= low).mean() >= 0.01 and (x < high).mean() <= 0.99 and (x <= high).mean() >= 0.9)
    assert good >= 0.95 * len(pairs)
