"""Spelling variants, bursts and keywords against direct searches."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from collocate.operators.bursts import word_bursts
from collocate.operators.profiles import decade_keywords
from collocate.operators.spelling import spelling_variants


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_variants_equal_a_full_comparison(spark):
    rng = random.Random(6)
    words = {"".join(rng.choice("abc") for _ in range(rng.randrange(1, 6))): rng.choice([1, 2, 5, 300, 5000, 5000])
             for _ in range(260)} | {"q" * 900: 1, "q" * 901: 700, "ab": 3, "ba": 900}
    got = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(list(words.items()), "word string, uses long")).collect()}
    want = {}
    for word, uses in words.items():
        near = min(((-n, other) for other, n in words.items() if one_letter_apart(word, other)), default=None)
        if near and -near[0] >= 100 * uses:
            want[word] = (uses, near[1], -near[0])
    assert len(want) > 40 and got == want
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([("a", 1)], "word string, uses long"), ratio=1)


def test_spelling_variants_of_very_long_words_take_no_square_of_their_length(spark):
    # every pattern written out would be ten thousand million letters
    long = "".join(random.Random(7).choices("abcdefgh", k=100_000))
    words = [(long, 900), (long[:70_000] + "z" + long[70_001:], 2), (long[:5] + long[6:], 3), (long[::-1], 1)]
    got = {r.word: r.suggestion for r in spelling_variants(spark.createDataFrame(words, "word string, uses long")).collect()}
    assert got == {words[1][0]: long, words[2][0]: long}


def direct_bursts(uses, totals):
    """Every choice of states tried in turn."""
    usual, steps = sum(uses) / sum(totals), len(totals)
    if 2 * usual >= 1:
        return []
    cost = lambda t, q: -(uses[t] * math.log(q) + (totals[t] - uses[t]) * math.log(1 - q))
    choices = []
    for states in itertools.product((0, 1), repeat=steps):
        entries = sum(s and not before for before, s in zip((0, *states), states))
        total = sum(cost(t, usual * (1 + s)) for t, s in enumerate(states)) + entries * math.log(steps)
        choices.append((round(total, 7), sum(states), states))
    runs, best = [], (*min(choices)[2], 0)
    for t in range(steps):
        if best[t] and (t == 0 or not best[t - 1]):
            end = best.index(0, t)
            runs.append((t, end - 1, sum(uses[t:end]), sum(cost(i, usual) - cost(i, 2 * usual) for i in range(t, end))))
    return runs


def test_bursts_equal_the_best_of_all_choices(spark):
    rng = random.Random(9)
    years = [1901, 1902, 1904, 1905, 1910, 1911, 1912, 1950]
    series = {f"w{i:02d}": [rng.choice([0, 1, 2, 3, 40, 60]) for _ in years] for i in range(40)}
    series["common"] = [400 + rng.randrange(900) for _ in years]
    totals = [sum(s[t] for s in series.values()) for t in range(len(years))]
    rows = [(w, y, n) for w, s in series.items() for y, n in zip(years, s) if n]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "word string, year int, uses long")
    got = sorted(tuple(r) for r in word_bursts(table).collect())
    want = sorted((w, years[a], years[b], n, pytest.approx(g)) for w, s in series.items() if any(s)
                  for a, b, n, g in direct_bursts(s, totals))
    assert len(want) > 20 and got == want
    assert word_bursts(table.where("false")).count() == 0


def test_keywords_of_each_decade(spark):
    rows = [("war", 1941, 90), ("war", 1955, 10), ("the", 1941, 500), ("the", 1955, 500), ("jet", 1955, 40), ("jet", 1956, 20)]
    got = decade_keywords(spark.createDataFrame(rows, "word string, year int, uses long"), 2).orderBy("decade", "rank").collect()
    ratio = lambda a, b, A, B: 2 * (a * math.log(a * (A + B) / (A * (a + b))) + (b * math.log(b * (A + B) / (B * (a + b))) if b else 0))
    assert [tuple(r) for r in got] == [
        (1940, 1, "war", 90, 10, pytest.approx(ratio(90, 10, 590, 570))),
        (1950, 1, "jet", 60, 0, pytest.approx(ratio(60, 0, 570, 590))),
        (1950, 2, "the", 500, 500, pytest.approx(ratio(500, 500, 570, 590)))]
    single = spark.createDataFrame(rows[:1], "word string, year int, uses long")
    assert decade_keywords(single, 5).count() == 0
