"""Hard negatives for contrastive training, searched in blocks along a Hilbert curve.

Every usable row is a candidate; some are anchors.  Candidates are ordered by label and by
their place on a Hilbert curve and stored as Parquet blocks of neighbours.  A zone map holds
each block's smallest and largest value per dimension.  Interval arithmetic on it bounds
every score between an anchor and a block, so an anchor is sent only to blocks that can hold
one of its positives, or a score inside one of its windows of negatives.  Each block is then
compared exactly with the anchors sent to it, in cells of bounded size, and returns no more
rows per anchor than the answer has.

Components become whole numbers, ``floor(scale * x)``, within ``LIMIT`` on either side, and scores
are inner products; a shorter vector counts as ended by zeros.  Rows with a NULL id, label
or vector, or with a component that is NULL, NaN or infinite, take no part.  Rows that repeat
an id are rows of their own.  Equal scores rank by id.  A table without anchors,
positives or negatives gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collocate.llm.stored import stored

LIMIT = 1 << 20
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
# scores held at once, 8 bytes each
SCORES_AT_ONCE = 1 << 22

Batches = Iterator[pa.RecordBatch]


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of doubles, which hold these whole numbers exactly."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy()
    flat = column.flatten().to_numpy()
    if (lengths == width).all():
        return flat.reshape(-1, width).astype(np.float64)
    rows = np.zeros((len(lengths), width))
    rows[np.arange(width) < lengths[:, None]] = flat
    return rows


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each grid cell ``(rows, dimensions)`` on the Hilbert curve.

    Skilling's transform: undo the turns of the curve from the coarsest bit down, take
    the Gray code, and interleave the bits of all dimensions."""
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            turned = axis >> bit & 1 == 1
            swap = np.where(turned, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(turned, below, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    axes ^= flips
    key = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | axis >> bit & 1
    return key


@dataclass(frozen=True)
class ZoneMap:
    """Per block: its number, rows, smallest and largest label and component values."""

    blocks: np.ndarray
    rows: np.ndarray
    labels: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def bounds(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Smallest and largest score possible between each vector and each block."""
        positive, negative = np.maximum(vectors, 0), np.minimum(vectors, 0)
        return (positive @ self.low.T + negative @ self.high.T, positive @ self.high.T + negative @ self.low.T)


def zone_map(rows: DataFrame, width: int) -> ZoneMap:
    """Zone map of ``(block, label, vector)``.  Each task sums up the blocks it reads, so
    the driver receives about one row per block."""
    def summary(batches: Batches) -> Batches:
        zones: dict[int, list] = {}
        for batch in batches:
            blocks, labels = batch.column("block").to_numpy(), batch.column("label").to_numpy()
            vectors = _matrix(batch.column("vector"), width)
            for block in np.unique(blocks):
                at = blocks == block
                new = [at.sum(), labels[at].min(), labels[at].max(), vectors[at].min(axis=0), vectors[at].max(axis=0)]
                zones[block] = _merged(zones[block], new) if block in zones else new
        if zones:
            columns = [list(map(np.ndarray.tolist, map(np.asarray, part))) for part in zip(*zones.values(), strict=True)]
            yield pa.RecordBatch.from_pydict(dict(zip(("block", "rows", "first", "last", "low", "high"),
                                                      [[int(b) for b in zones], *columns], strict=True)))

    found: dict[int, list] = {}
    schema = "block long, rows long, first long, last long, low array<double>, high array<double>"
    for r in rows.select("block", "label", "vector").mapInArrow(summary, schema).collect():
        new = [r.rows, r["first"], r["last"], np.array(r.low), np.array(r.high)]
        found[r.block] = _merged(found[r.block], new) if r.block in found else new
    count, first, last, low, high = zip(*found.values(), strict=True)
    return ZoneMap(np.array(list(found)), np.array(count), np.array([first, last]), np.array(low), np.array(high))


def _merged(a: list, b: list) -> list:
    return [a[0] + b[0], min(a[1], b[1]), max(a[2], b[2]), np.minimum(a[3], b[3]), np.maximum(a[4], b[4])]


def _usable(rows: DataFrame, is_anchor: Column, names: tuple[str, str, str], scale: int) -> DataFrame:
    name, label, vector = (F.col(c) for c in names)
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int")
    return (rows.select(name.cast("long").alias("id"), label.cast("long").alias("label"), vector.alias("vector"),
                        F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~broken)
            .withColumn("vector", F.transform("vector", whole)))


def _on_curve(whole: ZoneMap, width: int) -> Callable[[Batches], Batches]:
    """Adds ``curve``, from the dimensions in which the table spreads most."""
    spread = (whole.high - whole.low)[0]
    widest = np.argsort(-spread, kind="stable")[:CURVE_DIMENSIONS]
    step = np.maximum(spread[widest], 1) / (1 << CURVE_BITS)

    def rows(batches: Batches) -> Batches:
        for batch in batches:
            cells = (_matrix(batch.column("vector"), width)[:, widest] - whole.low[0, widest]) // step
            key = hilbert_keys(np.minimum(cells, (1 << CURVE_BITS) - 1), CURVE_BITS)
            yield batch.append_column("curve", pa.array(key))
    return rows


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, highest first, earlier ones first among equals."""
    if len(scores) > k:
        last = np.partition(scores, -k)[-k]
        above = np.flatnonzero(scores > last)
        at = np.concatenate([above, np.flatnonzero(scores == last)[:k - len(above)]])
    else:
        at = np.arange(len(scores))
    return at[np.argsort(-scores[at], kind="stable")]


def _send(zones: ZoneMap, width: int, need: Callable) -> Callable[[Batches], Batches]:
    """One copy of each anchor for every block that ``need`` chooses."""
    def rows(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), step := max(1, SCORES_AT_ONCE // (8 * len(zones.blocks)))):
                part = batch.slice(start, step)
                anchor, zone = np.nonzero(need(part, *zones.bounds(_matrix(part.column("vector"), width))))
                yield part.take(pa.array(anchor)).append_column("block", pa.array(zones.blocks[zone]))
    return rows


def _compare(anchors: pa.Table, candidates: pa.Table, width: int) -> Iterator[tuple[int, np.ndarray, pa.Table]]:
    """Each anchor's number and its scores with all candidates, in order of their ids."""
    others = _matrix(candidates.column("vector"), width).T
    vectors = _matrix(anchors.column("vector"), width)
    step = max(1, SCORES_AT_ONCE // max(1, others.shape[1]))
    for start in range(0, len(vectors), step):
        for i, scores in enumerate(vectors[start:start + step] @ others, start):
            yield i, scores


def _in_cells(sent: DataFrame, blocks: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """Compare each block with the anchors sent to it.  Blocks that no anchor needs are not read."""
    cells = sent.select("block", "slice").distinct().collect()
    wanted = sent.sparkSession.createDataFrame(cells, "block long, slice int")
    chosen = (blocks.where(F.col("block").isin(sorted({c.block for c in cells})))
              .join(F.broadcast(wanted), "block").select("block", "slice", "row", "id", "label", "vector"))
    return sent.groupBy("block", "slice").cogroup(chosen.groupBy("block", "slice")).applyInArrow(compare, schema)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_column: str = "vec_id", label_column: str = "label",
                        vector_column: str = "embedding", positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90, scale: int = 256,
                        block_rows: int = 1 << 17, slice_rows: int = 1 << 17) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    An anchor's positives are its best ``positives`` other rows of the same label.  The negatives of
    a positive are the best ``negatives`` rows of other labels that score between ``low_percent`` and
    ``high_percent`` of it.  A cell holds at most about ``block_rows`` candidates and ``slice_rows`` anchors."""
    spark = rows.sparkSession
    usable = stored(_usable(rows, is_anchor, (id_column, label_column, vector_column), scale), "vectors")
    count, anchor_count, width = usable.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector"))).first()
    if not anchor_count:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    width = max(width, 1)
    whole = zone_map(usable.withColumn("block", F.lit(0).cast("long")), width)
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(count / block_rows))
    order = ["label", "curve", "id"]
    schema = "id long, label long, vector array<int>, anchor boolean, curve long"
    blocks = stored(usable.mapInArrow(_on_curve(whole, width), schema)
                    .repartitionByRange(parts, *order).sortWithinPartitions(*order)
                    .select(F.spark_partition_id().cast("long").alias("block"),
                            F.monotonically_increasing_id().alias("row"), "id", "label", "vector", "anchor"), "blocks")
    zones = zone_map(blocks, width)
    part = F.pmod(F.xxhash64("row"), F.lit(math.ceil(anchor_count / slice_rows))).cast("int")
    anchors = blocks.where("anchor").select(part.alias("slice"), "row", "id", "label", "vector")
    first, last = zones.labels

    def holds_positives(batch: pa.RecordBatch, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        label = batch.column("label").to_numpy()[:, None]
        # a block of this label alone and of enough rows sets a score that the others must reach
        sure = (first == label) & (last == label) & (zones.rows > positives)
        reach = np.where(sure, low, -np.inf).max(axis=1, keepdims=True)
        return (first <= label) & (label <= last) & (high >= reach)

    def best_positives(sent: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by([("id", "ascending"), ("row", "ascending")])
        labels, numbers = block.column("label").to_numpy(), block.column("row").to_numpy()
        label, own = sent.column("label").to_numpy(), sent.column("row").to_numpy()
        parts = [(np.zeros(0, np.int64),) * 3]
        for i, scores in _compare(sent, block, width):
            same = np.flatnonzero((labels == label[i]) & (numbers != own[i]))
            at = same[_best(scores[same], positives)]
            parts.append((np.full(len(at), i), at, scores[at].astype(np.int64)))
        anchor, at, score = map(np.concatenate, zip(*parts, strict=True))
        return pa.table({"row": own[anchor], "other": numbers[at], "other_id": block.column("id").take(at), "score": score})

    sent = stored(anchors.mapInArrow(_send(zones, width, holds_positives),
                                     "slice int, row long, id long, label long, vector array<int>, block long"), "positive-cells")
    found = _in_cells(sent, blocks, best_positives, "row long, other long, other_id long, score long")
    best = Window.partitionBy("row").orderBy(F.desc("score"), "other_id", "other")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    windows = found.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "other_id", "score"))).alias("found"))
    with_windows = anchors.join(windows, "row").select(
        "slice", "row", "id", "label", "vector", F.col("found.other_id").alias("positive_id"), F.col("found.score").alias("score"))

    def limits(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every window of a batch: its anchor, its place, and its lowest and highest whole score."""
        scores = batch.column("score")
        scores = scores.combine_chunks() if isinstance(scores, pa.ChunkedArray) else scores
        lengths, score = scores.value_lengths().to_numpy(), scores.flatten().to_numpy()
        anchor = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(anchor)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return anchor, place, -(-low_percent * score // 100), high_percent * score // 100

    def holds_negatives(batch: pa.RecordBatch, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        label = batch.column("label").to_numpy()[:, None]
        need = np.zeros(low.shape, bool)
        anchor, _, least, most = limits(batch)
        other = ((label < first) | (label > last)) & (zones.rows >= negatives)
        for i, a, b in zip(anchor, least, most, strict=True):
            # a block wholly inside the window and of enough rows raises the window's lower end
            sure = other[i] & (low[i] >= a) & (high[i] <= b)
            need[i] |= (high[i] >= max(a, np.where(sure, low[i], a).max())) & (low[i] <= b) & (a <= b)
        return need & ~((first == label) & (last == label))

    def best_negatives(sent: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by([("id", "ascending"), ("row", "ascending")])
        labels, label = block.column("label").to_numpy(), sent.column("label").to_numpy()
        anchor, place, least, most = limits(sent)
        starts = np.searchsorted(anchor, np.arange(len(sent) + 1))
        parts = [(np.zeros(0, np.int64),) * 3]
        for i, scores in _compare(sent, block, width):
            own = range(starts[i], starts[i + 1])
            if not own:
                continue
            other = np.flatnonzero((labels != label[i]) & (scores >= least[own].min()) & (scores <= most[own].max()))
            for w in own:
                inside = other[(scores[other] >= least[w]) & (scores[other] <= most[w])]
                at = inside[_best(scores[inside], negatives)]
                parts.append((np.full(len(at), w), at, scores[at].astype(np.int64)))
        window, at, score = map(np.concatenate, zip(*parts, strict=True))
        flat = lambda name: sent.column(name).combine_chunks().flatten().take(pa.array(window))
        return pa.table({"row": sent.column("row").take(anchor[window]), "anchor_id": sent.column("id").take(anchor[window]),
                         "place": place[window], "positive_id": flat("positive_id"), "positive_score": flat("score"),
                         "negative_id": block.column("id").take(at), "negative": block.column("row").take(at),
                         "negative_score": score})

    sent = stored(with_windows.mapInArrow(
        _send(zones, width, holds_negatives), "slice int, row long, id long, label long, vector array<int>, "
        "positive_id array<long>, score array<long>, block long"), "negative-cells")
    found = _in_cells(sent, blocks, best_negatives, "row long, anchor_id long, place long, positive_id long, "
                      "positive_score long, negative_id long, negative long, negative_score long")
    best = Window.partitionBy("row", "place").orderBy(F.desc("negative_score"), "negative_id", "negative")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
