"""Leaked benchmark items against direct containment, in invented texts."""

from __future__ import annotations

import random

from collocate.llm.decontamination import find_leaks


def shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_leaks_match_direct_search(spark):
    rng = random.Random(6)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [(i, " ".join(word() for _ in range(rng.randrange(5, 90)))) for i in range(60)]
    items += [(100, None), (101, ""), (102, "too short"), (3, items[3][1]), (None, items[4][1])]
    docs = [(0, None), (1, ""), (None, items[0][1])]
    for d in range(2, 160):
        words = [word() for _ in range(rng.choice([0, 30, 300, 4000 if d < 20 else 60]))]
        if d % 2:
            passage = rng.choice(items[:60])[1].upper().split()
            if d % 3 == 0:
                passage[rng.randrange(len(passage))] = "edit"
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
        docs.append((d, " ".join(words)))
    docs.append(docs[5])
    want = {(d, i) for d, t in docs if d is not None for i, item in items
            if i is not None and shingles(item) and len(shingles(item) & shingles(t)) >= .8 * len(shingles(item))}
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "0 as item_id")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (16_000_000, 4000):
        got = [(r.doc_id, r.item_id) for r in find_leaks(frame, benchmark, block_chars=block).collect()]
        assert sorted(got) == sorted(want)


def test_finds_every_very_short_item(spark):
    items = [(i, " ".join(f"i{i}w{j}" for j in range(5 + i % 8))) for i in range(2000)]
    docs = [(i, f"{'before ' * 40}{text} {' '.join(f'd{i}x{j}' for j in range(60))}") for i, text in items]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(2000)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_leaks(docs, items).count() == 1
    assert find_leaks(docs.limit(0), items).count() == find_leaks(docs, items.limit(0)).count() == 0
