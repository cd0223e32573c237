"""Benchmark items found inside longer documents by MinHash containment search.

A short item is a tiny part of a long document, so their signatures would hardly
ever agree.  The search is therefore partitioned by item size: for the items of
``s / 2`` to ``s`` shingles, every document is cut into blocks of ``2 s``
shingles that start every ``s``.  Any passage of that size lies whole in one
block, and a block is at most a few times as large as the item, so an item that
is mostly there shares one of ``FUNCTIONS`` MinHash values with it (all but 1 in
20,000 at a containment of 0.8).  Items of up to ``FEW`` shingles have too few for
that and are looked up by every shingle instead.  Candidates are verified by exact
containment of the item's shingles in the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.llm.near_duplicates import SHINGLE
from collocate.llm.word_hashes import hashed_words, short_windows

FUNCTIONS = 48
FEW = 8
_RANDOM = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, (FUNCTIONS, 2), dtype=np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class ItemClass:
    """Items of ``size / 2`` to ``size`` shingles: per MinHash function the sorted
    values and the item each belongs to."""

    size: int
    values: list[np.ndarray]
    owners: list[np.ndarray]


def _item_shingles(texts: list[str]) -> list[np.ndarray]:
    found = []
    for words in hashed_words(pa.array(texts, pa.string()), fold_case=True):
        found += [np.unique(short_windows(words.hashes[a:b], SHINGLE))
                  for a, b in zip(words.bounds, words.bounds[1:], strict=False)]
    return found


def _small_items(shingles: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Every shingle of the small items, sorted, and the item each belongs to."""
    small = [i for i, s in enumerate(shingles) if 0 < len(s) <= FEW]
    values = np.concatenate([np.empty(0, np.uint64), *(shingles[i] for i in small)])
    owners = np.repeat(np.array(small, np.int64), [len(shingles[i]) for i in small])
    order = np.argsort(values)
    return values[order], owners[order]


def _pairs(values: np.ndarray, owners: np.ndarray, wanted: np.ndarray, document: np.ndarray) -> np.ndarray:
    """``document << 32 | item`` wherever a document's wanted value is an item's."""
    left = np.searchsorted(values, wanted, "left")
    times = np.searchsorted(values, wanted, "right") - left
    hit = np.flatnonzero(times)
    times, left = times[hit], left[hit]
    entry = np.repeat(left - (np.cumsum(times) - times), times) + np.arange(times.sum())
    return np.repeat(document[hit], times) << 32 | owners[entry]


def _classes(shingles: list[np.ndarray]) -> list[ItemClass]:
    sizes = np.array([1 << int(len(s) - 1).bit_length() if len(s) > FEW else 0 for s in shingles])
    classes = []
    for size in np.unique(sizes[sizes > 0]).tolist():
        items = np.flatnonzero(sizes == size)
        values, owners = [], []
        for add, factor in _RANDOM:
            low = np.array([((shingles[i] ^ add) * factor).min() for i in items], np.uint64)
            order = np.argsort(low)
            values.append(low[order])
            owners.append(items[order])
        classes.append(ItemClass(size, values, owners))
    return classes


def _candidates(windows: np.ndarray, document: np.ndarray, n: int, classes: list[ItemClass],
                small: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Distinct (document, item) pairs, as ``document << 32 | item``."""
    found = [_pairs(*small, windows, document)]
    first = np.searchsorted(document, np.arange(n + 1))
    cuts = []
    for c in classes:
        # half blocks of ``size`` shingles that never cross documents
        count = -(-np.diff(first) // c.size)
        half_document = np.repeat(np.arange(n), count)
        place = np.arange(len(half_document)) - np.repeat(np.cumsum(count) - count, count)
        cuts.append((first[half_document] + place * c.size, half_document))
    for i, (add, factor) in enumerate(_RANDOM if classes else ()):
        hashed = (windows ^ add) * factor
        for c, (starts, owner) in zip(classes, cuts, strict=True):
            low = np.minimum.reduceat(hashed, starts)
            # a block is two neighbouring halves of one document
            joined = low.copy()
            together = owner[1:] == owner[:-1]
            joined[:-1][together] = np.minimum(low[:-1], low[1:])[together]
            found.append(_pairs(c.values[i], c.owners[i], joined, owner))
    return np.unique(np.concatenate(found))


def _search(item_ids: list[int], texts: list[str], threshold: float):
    shingles = _item_shingles(texts)
    classes, small = _classes(shingles), _small_items(shingles)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text"), fold_case=True):
                document = words.documents()
                windows = short_windows(words.hashes, SHINGLE)
                if not len(windows) or not (classes or len(small[0])):
                    continue
                inside = document[:len(windows)] == document[SHINGLE - 1:]
                windows, document = windows[inside], document[:len(inside)][inside]
                if not len(windows):
                    continue
                docs, items, shares = [], [], []
                for pair in _candidates(windows, document, len(words), classes, small).tolist():
                    doc, item = pair >> 32, pair & 0xFFFFFFFF
                    low, high = np.searchsorted(document, [doc, doc + 1])
                    share = np.isin(shingles[item], windows[low:high]).mean()
                    if share >= threshold:
                        docs.append(words.first + doc)
                        items.append(item_ids[item])
                        shares.append(share)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(docs, pa.int64())), pa.array(items, pa.int64()),
                     pa.array(shares, pa.float64())], ["doc_id", "item_id", "containment"])
    return rows


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8,
               block_chars: int = 16_000_000) -> DataFrame:
    """``(doc_id, item_id, containment)`` for every document that holds at least
    ``threshold`` of the distinct five-word shingles of a benchmark item.

    A-Z count as a-z.  Items of fewer than five words name no passage and are not
    searched, nor are null texts or rows without an id.  Texts of any length are searched whole.  Repeated rows give one
    result.  Items go to the tasks in blocks of about ``block_chars`` characters,
    so a benchmark of any size is searched, with one scan of ``docs`` per block.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where(
        "item_id is not null and text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = docs.mapInArrow(_search([r.item_id for r in own], [r.text for r in own], threshold),
                               "doc_id long, item_id long, containment double")
        found = part if found is None else found.union(part)
    return found.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
