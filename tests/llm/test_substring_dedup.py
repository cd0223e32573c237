"""Repeated word sequences against a direct search over small invented texts."""

from __future__ import annotations

import hashlib
import random

from collocate.llm.substring_dedup import kept_digest


def expected(rows, length):
    first = {}
    split = [(d, (t or "").encode().split()) for d, t in rows]
    for d, words in split:
        if d is not None:
            for i in range(len(words) - length + 1):
                key = tuple(words[i:i + length])
                first[key] = min(d, first.get(key, d))
    out = []
    for d, words in split:
        gone = set()
        for i in range(len(words) - length + 1):
            if d is not None and first[tuple(words[i:i + length])] < d:
                gone.update(range(i, i + length))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((d, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_matches_direct_search(spark):
    rng = random.Random(3)
    passage = [f"w{rng.randrange(900)}" for _ in range(140)]
    rows = [(1000, None), (1001, ""), (1002, " \t\n"), (None, " ".join(passage)), (1003, "é ü a")]
    for d in range(60):
        words = [rng.choice("ab") if d % 9 == 0 else f"w{rng.randrange(900)}"
                 for _ in range(rng.randrange(120))]
        if d % 3 == 0:
            a = rng.randrange(80)
            words[rng.randrange(len(words) + 1):0] = passage[a:a + rng.randrange(140)]
        if d % 7 == 0 and len(words) > 20:
            words[len(words) // 2] = "edited"
        rows.append((d, rng.choice([" ", "\n", " \x0b "]).join(words)))
    rows += [rows[20], (12, rows[9][1]), (70, " ".join(passage)), (71, " ".join(passage * 3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'x' as row_key", "1 as begin")
    for length in (50, 7):
        got = sorted(map(tuple, kept_digest(docs, length).collect()), key=str)
        assert got == expected(rows, length)


def test_empty_table(spark):
    assert kept_digest(spark.createDataFrame([], "doc_id long, text string")).count() == 0
