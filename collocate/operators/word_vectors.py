"""Short dense word vectors: the main directions of the matrix of positive pair scores.

Block power iteration: a few more directions than needed are multiplied by the matrix again and again.
The matrix and the directions stay distributed.  Only the small matrix of dot products between
directions reaches the driver, which derives from it how to make them orthogonal.  A product
deals the matrix's columns into blocks; each task multiplies a block by its words' vectors and
returns one partial sum per row, so a frequent word's column is no more than a block's share of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.operators.joins import join_lookup
from collocate.operators.ranking import rank_score
from collocate.session import materialize

# directions carried along beyond those asked for, which speeds up convergence
SPARE = 30
# added to the diagonal, relative to the matrix's length: keeps directions apart where the matrix has too few
SHIFT = 1e-4
SMALLEST_GAIN = 4e-3


def _stack(column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.ListArray:
    starts = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(starts, np.ascontiguousarray(rows).ravel())


def _first_vectors(words: DataFrame, size: int) -> DataFrame:
    """Reproducible pseudo-random start vectors, from hashes of the words."""
    parts = F.transform(F.sequence(F.lit(1), F.lit(size)), lambda i: F.xxhash64("word", i) / float(1 << 63))
    return words.select("id", parts.alias("vector"))


def _dot_products(vectors: DataFrame, size: int) -> np.ndarray:
    """Dot products between all columns, summed up per task and then by Spark."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = _stack(batch.column("vector"))
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.ravel()], pa.list_(pa.float64()))})

    sums = (vectors.select("vector").mapInArrow(partial, "sums array<double>")
            .select(F.posexplode("sums").alias("at", "part")).groupBy("at").agg(F.sum("part").alias("part")))
    total = np.zeros(size * size)
    for row in sums.collect():
        total[row["at"]] = row.part
    return total.reshape(size, size)


def _times(matrix: DataFrame, vectors: DataFrame, turn: np.ndarray, blocks: int) -> DataFrame:
    """The matrix ``(row, column, value)`` times ``vectors`` after these were turned by a small matrix."""
    def multiply(entries: pa.Table, words: pa.Table) -> pa.Table:
        ids = words.column("id").to_numpy()
        order = np.argsort(ids)
        turned = (_stack(words.column("vector")) @ turn)[order]
        row, column, value = (entries.column(c).to_numpy() for c in ("row", "column", "value"))
        by_row = np.argsort(row, kind="stable")
        rows, starts = np.unique(row[by_row], return_index=True)
        at = np.searchsorted(ids[order], column[by_row])
        sums = np.empty((len(rows), turn.shape[1]))
        for j in range(turn.shape[1]):  # one direction at a time, to bound memory
            sums[:, j] = np.add.reduceat(value[by_row] * turned[at, j], starts)
        return pa.table({"id": rows, "part": _lists(sums)})

    block = lambda c: F.pmod(F.xxhash64(c), F.lit(blocks)).alias("block")
    parts = (matrix.select(block("column"), "row", "column", "value").groupBy("block")
             .cogroup(vectors.select(block("id"), "id", "vector").groupBy("block"))
             .applyInArrow(multiply, "id long, part array<double>"))
    sums = [F.sum(F.get("part", F.lit(i))) for i in range(turn.shape[1])]
    return materialize(parts.groupBy("id").agg(F.array(*sums).alias("vector")))


def word_vectors(scores: DataFrame, dimensions: int = 50, block_entries: int = 2_000_000) -> DataFrame:
    """``(word, vector)`` for every word of the pairs ``(w1, w2, pmi)``.

    The vectors are the rows of a matrix with orthogonal columns of length 1 that keeps as much as possible of
    the symmetric matrix of positive scores.  With fewer words than ``dimensions`` they are as
    long as there are words."""
    words = materialize(scores.select(F.explode(F.array("w1", "w2")).alias("word")).distinct()
                        .withColumn("id", F.monotonically_increasing_id()))
    count = words.count()
    if not count:
        return words.select("word", F.array().cast("array<double>").alias("vector"))
    size, dimensions = min(count, dimensions + SPARE), min(count, dimensions)
    named = lambda word, name: words.select(F.col("word").alias(word), F.col("id").alias(name))
    pairs = join_lookup(join_lookup(scores.where(rank_score() > 0).select("w1", "w2", "pmi"), named("w1", "row"), ["w1"]),
                        named("w2", "column"), ["w2"]).select("row", "column", F.col("pmi").alias("value"))
    pairs = materialize(pairs.union(pairs.where("row != column").select("column", "row", "value")))
    entries, squares = pairs.agg(F.count("*"), F.sum(F.col("value") * F.col("value"))).first()
    shift = SHIFT * float(squares or 1) ** 0.5
    matrix = materialize(pairs.union(words.select("id", "id", F.lit(shift))))
    blocks = max(words.sparkSession.sparkContext.defaultParallelism, -(-(entries + count) // block_entries))

    vectors = materialize(_first_vectors(words, size))
    squared, directions = np.linalg.eigh(_dot_products(vectors, size))
    kept = 0.0
    while True:
        # columns of length 1, at right angles
        turn = directions / np.sqrt(squared)
        product = _times(matrix, vectors, turn, blocks)
        squared, directions = np.linalg.eigh(_dot_products(product, size))
        before, kept = kept, squared[-dimensions:].sum()
        if kept - before <= SMALLEST_GAIN * kept:
            break
        vectors = product
    turn = turn @ directions[:, -dimensions:]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "vector": _lists(_stack(batch.column("vector")) @ turn)})

    return words.join(vectors.mapInArrow(finish, "id long, vector array<double>"), "id").select("word", "vector")
