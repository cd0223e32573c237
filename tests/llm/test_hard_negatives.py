"""Hard negatives against a direct search over all pairs."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from collocate.llm.hard_negatives import hilbert_keys, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, row string"


def direct_negatives(rows, is_anchor):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if label is not None and v is not None
            and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for n, (i, label, v) in enumerate(rows):
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for m, (j, other, w) in enumerate(rows) if m != n)
        for score, j, _ in [r for r in scored if r[2] == label][:5]:
            window = [r for r in scored if r[2] != label and 30 * -score <= 100 * -r[0] <= 90 * -score]
            found += [(i, j, rank, k, -score, -s) for rank, (s, k, _) in enumerate(window[:10], 1)]
    return found


def test_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


@pytest.mark.parametrize("sizes", [{}, {"block_rows": 40, "slice_rows": 7}])
def test_matches_direct_search(spark, sizes):
    rng = random.Random(8)
    f32 = lambda x: float(np.float32(x))
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(6)]
    rows = [(i, i % 4, [f32(c + rng.gauss(0, 0.2)) for c in centres[i % 6]]) for i in range(400)]
    rows += [(500 + i, i % 2, rows[20][2]) for i in range(60)]  # copies under two labels
    rows += [(700, None, [1.0] * 12), (710, 1, None), (720, 1, [None] * 12), (730, 1, [math.nan] * 12),
             (740, 77, [1.0] * 12), (750, 2, []), (760, 2, [0.0] * 12), (770, 3, [2.0] * 5)]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, **sizes).collect()
    want = direct_negatives(rows, lambda i: i % 10 == 0)
    assert len(want) > 500 and Counter(map(tuple, got)) == Counter(want)


def test_tables_without_an_answer(spark):
    table = spark.createDataFrame([(1, 1, [1.0], "x"), (2, 2, [1.0], "x")], SCHEMA)
    assert mine_hard_negatives(table, F.lit(False)).count() == 0
    assert mine_hard_negatives(table.where("false"), F.lit(True)).count() == 0
    assert mine_hard_negatives(table, F.lit(True)).count() == 0  # no positives
