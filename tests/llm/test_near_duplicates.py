"""Near-duplicate groups against all pairs, on edited copies of invented texts."""

from __future__ import annotations

import random

from collocate.llm.near_duplicates import _all_cells, keep_one_per_group, near_duplicates


def direct(rows, percent):
    sets = {}
    for d, t in rows:
        words = (t or "").lower().encode().split()
        sets[d] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}

    def find(d):
        while group[d] != d:
            d = group[d]
        return d

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                group[high] = low
    return {d: (len(s), find(d), find(d) == d) for d, s in sets.items()}


def test_groups_match_all_pairs(spark):
    rng = random.Random(8)
    rows = [(0, None), (1, ""), (2, "two words"), (3, "Two WORDS"), (4, "a b c d e"), (5, "A b c d e")]
    for base in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(30, 200))]
        for _ in range(rng.randrange(1, 30)):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "edit"
            rows.append((len(rows), " ".join(copy)))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as tree", "2 as component")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 85).collect()}
    assert got == direct(rows, 85)


def template_texts(n, core, own, shared, pairs):
    """``n`` texts of ``core`` common words and ``own`` words each; of the latter,
    the two texts of each pair share the first ``shared``."""
    tails = [[f"t{d}x{i}" for i in range(own)] for d in range(n)]
    for a, b in pairs:
        tails[b][:shared] = tails[a][:shared]
    return [(d, " ".join([f"c{i}" for i in range(core)] + tail)) for d, tail in enumerate(tails)]


def test_near_misses_do_not_hide_a_link(spark):
    # any two texts share 84.7 percent, those of a pair 86.4
    pairs = [(3, 70), (11, 90), (40, 41)]
    rows = template_texts(100, 404, 36, 4, pairs)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 85).collect()}
    assert got == direct(rows, 85)
    assert all(got[b][1] == a for a, b in pairs)


def test_links_in_a_large_template_family(spark):
    # any two texts share 71 percent, those of a pair 86
    pairs = [(d, d + 1500) for d in range(0, 1500, 3)]
    docs = spark.createDataFrame(template_texts(3000, 104, 20, 11, pairs), "doc_id long, text string")
    found = near_duplicates(docs.repartition(8), 85).where("component_id != doc_id").collect()
    assert sorted((r.component_id, r.doc_id) for r in found) == pairs


def test_all_components_of_a_large_region_meet(spark):
    places = spark.range(2000).selectExpr("id as doc_id", "5L as prefix", "2000L as region")
    component = spark.range(900).selectExpr("id as node", "id div 600 * 600 as component")
    cells = {}
    for r in _all_cells(places, component).collect():
        cells.setdefault(r.cell, {}).setdefault(r.block, []).append(r.doc_id)
    assert max(sum(map(len, blocks.values())) for blocks in cells.values()) < 1200
    met = set()
    for blocks in cells.values():
        first, second = blocks[min(blocks)], blocks[max(blocks)]
        met.update((min(a, b), max(a, b)) for a in first for b in second)
    group = lambda d: d // 600 * 600 if d < 900 else d
    assert all((a, b) in met for b in range(2000) for a in range(b) if group(a) != group(b))


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(5, long), (5, long), (5, "other text here"), (None, long), (None, None), (3, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or -1, r.n_shingles, r.component_id or -1, r.kept) for r in near_duplicates(docs).collect()))
    assert got == [(-1, 0, -1, True), (-1, 56, -1, True), (3, 56, 3, True), (5, 1, 5, True), (5, 56, 3, False),
                   (5, 56, 3, False)]
    left = sorted((r.doc_id or -1, r.text or "") for r in keep_one_per_group(docs).collect())
    assert left == [(-1, ""), (-1, long), (3, long), (5, "other text here")]
    assert near_duplicates(docs.limit(0)).count() == 0
