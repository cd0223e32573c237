"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is its set of distinct five-word shingles.  Documents with equal sets
are one class and take part once.  Each tree of the forest sorts the classes by
another run of MinHash values, so that similar ones stand next to each other:

* A region is a set of classes with the same first ``DEPTH`` values.  In each tree a class
  proposes its neighbour in sorted order where both share a long prefix.  The larger a
  region, the more further values divide it, so that no task sorts all of it.
* Neighbours link most copies.  What they miss is found in cells: a region of more than ``REGION``
  classes is dealt out in blocks, and each two blocks meet in a cell of their own.  A cell tests all
  pairs of different components whose signatures agree enough, and returns only
  links that join two components, never more than it has classes.

All links are confirmed on the full shingle sets and followed to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collocate.llm.stored import join_totals, stored
from collocate.llm.word_hashes import HashedWords, hashed_words, mix, range_hashes, short_windows
from collocate.operators.graph import connected_components

SHINGLE = 5
TREES, VALUES, DEPTH = 16, 16, 4
REGION = 400
# values that neighbours must share to be compared
PREFIX = 8
_DOCUMENT_STEP = np.uint64(0x9E3779B97F4A7C15)
_FUNCTIONS = np.random.Generator(np.random.PCG64(7)).integers(
    1, 2**63, (TREES * VALUES, 2), dtype=np.uint64) | np.uint64(1)


def shingle_sets(words: HashedWords, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every document, by document: (document, hash).

    A document with fewer words than ``size`` has its whole word sequence as its
    only shingle, one without words has none.
    """
    counts = np.diff(words.bounds)
    document = words.documents()
    windows = short_windows(words.hashes, size)
    inside = document[:len(windows)] == document[size - 1:] if len(windows) else np.empty(0, bool)
    few = np.flatnonzero((counts > 0) & (counts < size))
    whole = range_hashes(words.hashes, words.bounds[few], words.bounds[few + 1])
    owner = np.concatenate([document[:len(windows)][inside], few])
    hashes = np.concatenate([windows[inside], whole])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new], hashes[new]


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hashed_words(batch.column("text"), fold_case=True):
            owner, hashes = shingle_sets(words)
            n = len(words)
            size = np.bincount(owner, minlength=n)
            filled = np.flatnonzero(size)
            starts = np.searchsorted(owner, filled)
            digest = np.zeros(n, np.uint64)
            values = np.zeros((n, TREES * VALUES), np.uint64)
            if len(filled):
                digest[filled] = np.add.reduceat(mix(hashes + _DOCUMENT_STEP), starts)
                for i, (add, factor) in enumerate(_FUNCTIONS):
                    values[filled, i] = np.minimum.reduceat((hashes ^ add) * factor, starts)
            sketch = (mix(values) >> np.uint64(56)).astype(np.uint8)
            keys = np.zeros((n, TREES), np.uint64)
            for tree in range(TREES):
                for value in values[:, tree * VALUES:tree * VALUES + DEPTH].T:
                    keys[:, tree] = mix(keys[:, tree] * np.uint64(3) + value + np.uint64(tree))
            rows = batch.slice(words.first, n)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), rows.column("version"), pa.array(size), pa.array(mix(digest + size.astype(np.uint64)).view(np.int64)),
                pa.array([r.tobytes() for r in sketch], pa.binary()),
                pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), TREES).cast(
                    pa.list_(pa.int64()))],
                ["doc_id", "version", "n_shingles", "set_key", "sketch", "prefixes"])


def _agreement(threshold: float) -> int:
    """Signature values in which a pair at the threshold agrees, less three standard deviations."""
    n = TREES * VALUES
    return int(n * threshold - 3 * np.sqrt(n * threshold * (1 - threshold)))


def _neighbours(places: DataFrame, sketches: DataFrame) -> DataFrame:
    """``(a, b)``: classes next to each other in the order of a tree that share ``PREFIX`` values."""
    further = f"cast(least(greatest(ceil(log2(region / {REGION})), 0), {PREFIX - DEPTH}) as int)"
    start = Window.partitionBy("tree", "prefix", F.expr(f"substring(values, {DEPTH + 1}, {further})")).orderBy("values", "doc_id")
    shared = lambda c: F.substring(c, 1, PREFIX)
    pairs = (places.join(sketches, "doc_id")
             .select("doc_id", "tree", "prefix", "region", F.expr(f"substring(sketch, tree * {VALUES} + 1, {VALUES})").alias("values"))
             .select("doc_id", "values", F.lag("doc_id").over(start).alias("other"), F.lag("values").over(start).alias("other_values"))
             .where(shared("values") == shared("other_values")))
    return pairs.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()


Cell = tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _cells(batches: Iterator[pa.RecordBatch], most_rows: int) -> Iterator[Cell]:
    """One cell after another from rows sorted by cell: its rows, ids, components, sketches, and
    which of its classes look for partners.  Where it holds two blocks, the first one's classes do."""
    def split(held: list[pa.RecordBatch]) -> Iterator[Cell]:
        table = pa.Table.from_batches(held)
        cell = table["cell"].to_numpy()
        new = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        for start, stop in zip(new, np.append(new[1:], len(cell)), strict=True):
            part = table.slice(start, stop - start)
            ids, groups, blocks = (part[c].to_numpy() for c in ("doc_id", "component", "block"))
            sketches = np.frombuffer(b"".join(part["sketch"].to_pylist()), np.uint8).reshape(len(part), -1)
            yield part, ids, groups.copy(), sketches, blocks

    held, size = [], 0
    for batch in batches:
        # hold back the last cell of a batch, which may go on in the next
        cell = batch.column("cell").to_numpy()
        cut = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
        if cut and size + cut > most_rows:
            yield from split([*held, batch.slice(0, cut)])
            held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += len(batch)
    if size:
        yield from split(held)


def _near(i: int, groups: np.ndarray, sketches: np.ndarray, among: np.ndarray, agree: int) -> np.ndarray:
    """Classes of other components whose signatures agree with class ``i`` in ``agree`` values."""
    other = among[groups[among] != groups[i]]
    return other[(sketches[other] == sketches[i]).sum(axis=1) >= agree]


def _promising_rows(agree: int):
    """The rows of each cell that have a possible partner in it."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, groups, sketches, blocks in _cells(batches, 20_000):
            chosen, among = np.zeros(len(part), bool), np.flatnonzero(blocks == blocks.max())
            for i in np.flatnonzero(blocks == blocks.min()):
                near = _near(i, groups, sketches, among, agree)
                chosen[near] = True
                chosen[i] |= len(near) > 0
            if chosen.any():
                yield from part.select(["doc_id", "component", "block", "cell"]).filter(pa.array(chosen)).combine_chunks().to_batches()
    return rows


def _joining_rows(percent: int, agree: int):
    """Links of each cell that join two components, confirmed on the full shingle sets."""
    def sets_of(texts: pa.ChunkedArray) -> list[np.ndarray]:
        sets = []
        for words in hashed_words(texts.combine_chunks(), fold_case=True):
            owner, hashes = shingle_sets(words)
            sets += np.split(hashes, np.searchsorted(owner, np.arange(1, len(words))))
        return sets

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, groups, sketches, blocks in _cells(batches, 1_000):
            sets, among, found = sets_of(part["text"]), np.flatnonzero(blocks == blocks.max()), []
            sizes = np.array([len(x) for x in sets])
            for i in np.flatnonzero(blocks == blocks.min()):
                near = _near(i, groups, sketches, among, agree)
                # sets of too different size cannot share enough
                near = near[(100 * np.minimum(sizes[near], sizes[i]) >= percent * np.maximum(sizes[near], sizes[i])) & (sizes[near] > 0)]
                if not len(near) or not sizes[i]:
                    continue
                shingles = np.concatenate([sets[j] for j in near])
                at = np.minimum(np.searchsorted(sets[i], shingles), sizes[i] - 1)
                both = np.add.reduceat((sets[i][at] == shingles).astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
                for j in near[100 * both >= percent * (sizes[near] + sizes[i] - both)]:
                    if groups[j] != groups[i]:
                        found.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
                        groups[groups == groups[j]] = groups[i]
            if found:
                a, b = np.array(found, np.int64).T
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})
    return rows


def _all_cells(places: DataFrame, component: DataFrame) -> DataFrame:
    """Cells in which any two classes of a region meet that are in different
    components: ``doc_id, component, block, cell``.

    The classes of a region's largest component need not meet each other.  They
    have blocks of their own, which meet only the blocks of all other classes.
    """
    rows = (places.join(component.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id")))
    parts = (rows.groupBy("prefix", "component").agg(F.count("*").alias("n")).groupBy("prefix")
             .agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1"))
    rows = (join_totals(rows, parts.select("prefix", "main"), "prefix")
            .withColumn("others", F.expr(f"ceil((region - main.n) / {REGION})"))
            .withColumn("mains", F.expr(f"ceil(main.n / {REGION})"))
            .withColumn("place", F.xxhash64("doc_id", "prefix")))
    small, in_main = F.col("region") <= REGION, F.col("component") == F.col("main.component")
    block = (F.when(small, F.lit(0)).when(in_main, F.expr("others + pmod(place, mains)"))
             .otherwise(F.expr("pmod(place, others)")))
    last = F.when(small, F.lit(0)).when(in_main, F.expr("others - 1")).otherwise(F.expr("others + mains - 1"))
    return (rows.withColumn("block", block.cast("long"))
            .withColumn("meets", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))))
            .select("doc_id", "component", "block",
                    F.xxhash64("prefix", F.least("block", "meets"), F.greatest("block", "meets")).alias("cell")))


def _confirm_rows(percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                sets = []
                for side in ("text_a", "text_b"):
                    sets.append([])
                    for words in hashed_words(part.column(side), fold_case=True):
                        owner, hashes = shingle_sets(words)
                        bounds = np.searchsorted(owner, np.arange(1, len(words)))
                        sets[-1] += np.split(hashes, bounds)
                linked = []
                for a, b in zip(*sets, strict=True):
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    linked.append(100 * both >= percent * (len(a) + len(b) - both))
                yield part.select(["a", "b"]).filter(pa.array(linked))
    return rows


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` percent of
    their union, directly or through others.

    Returns per input row ``doc_id, n_shingles, component_id`` (the smallest id
    in the group), ``kept`` (the row has that id) and ``version`` (a hash of the
    text, which tells texts of one ``doc_id`` apart).  A-Z count as a-z.  Null
    and empty texts are linked with nothing.  Rows that share a ``doc_id`` count
    as one document with several texts; rows without one are kept and link
    nothing.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    versions = docs.withColumn("version", F.hash("text"))
    signed = stored(versions.mapInArrow(_signature_rows, "doc_id long, version int, n_shingles long, set_key long, sketch binary, "
                                                     "prefixes array<long>"), "signatures")
    sets = signed.where("n_shingles > 0 and doc_id is not null")
    classes = sets.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    members = join_totals(sets.select("doc_id", "set_key"), classes, "set_key").select(
        F.col("doc_id").alias("src"), F.col("first_id").alias("dst"))
    first = join_totals(sets, classes, "set_key").where("doc_id = first_id")
    prefixes = first.select("doc_id", F.posexplode("prefixes").alias("tree", "prefix"))
    # a prefix of its own brings a class no candidates
    shared = prefixes.groupBy("prefix").agg(F.count("*").alias("region")).where("region > 1")
    places = stored(join_totals(prefixes, shared, "prefix").select("doc_id", "tree", "prefix", "region"), "forest-places")
    ids = places.select("doc_id").distinct()
    sketches = stored(first.select("doc_id", "sketch").join(ids, "doc_id"), "sketches")
    # the only time that texts move; a merge join does so alike at every size
    texts = stored(docs.join(ids.hint("merge"), "doc_id"), "candidate-texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                .mapInArrow(_confirm_rows(percent), "a long, b long").distinct().toDF("src", "dst"))

    links = stored(confirmed(_neighbours(places, sketches)), "links")
    by_cell = lambda rows: rows.repartition("cell").sortWithinPartitions("cell")
    agree = _agreement(percent / 100)
    cells = _all_cells(places.drop("tree"), stored(connected_components(links), "components"))
    promising = stored(by_cell(cells.join(sketches, "doc_id")).mapInArrow(
        _promising_rows(agree), "doc_id long, component long, block long, cell long"), "promising")
    joining = by_cell(promising.join(sketches, "doc_id").join(texts, "doc_id")).mapInArrow(
        _joining_rows(percent, agree), "a long, b long").distinct().toDF("src", "dst")
    component = stored(connected_components(stored(links.union(joining), "all-links")), "components")
    named = classes.join(component.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "set_key", F.coalesce("component", "first_id").alias("class_id"))
    found = join_totals(signed.select("doc_id", "version", "n_shingles", "set_key"), named, "set_key", "left")
    own = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("class_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", own.alias("component_id"),
                        own.eqNullSafe(F.col("doc_id")).alias("kept"), "version")


def keep_one_per_group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps, repeated rows once.

    Of several texts under one ``doc_id``, only those that repeat an earlier
    document go.
    """
    repeats = near_duplicates(docs, percent).where(~F.col("kept")).select(
        F.col("doc_id").alias("repeat_id"), F.col("version").alias("repeat_version")).distinct()
    rows = docs.withColumn("text_version", F.hash("text"))
    same = (F.col("doc_id") == F.col("repeat_id")) & (F.col("text_version") == F.col("repeat_version"))
    return rows.join(repeats, same, "left_anti").dropDuplicates(["doc_id", "text_version"]).drop("text_version")
