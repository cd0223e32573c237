"""Removal of long word sequences that an earlier document already holds.

A window is ``length`` consecutive words of one document.  Every word that
lies in a window which also starts in a document with a smaller id goes.

Repeats are found level by level.  The first level looks at windows of half
the length.  Two equal full windows share the same smallest half window, so
only that one, the window's *anchor*, stands for all full windows around it
(a *span*).  Spans whose anchor repeats in another document are extended to
twice the anchor's length and compared again; all others are dropped after
the first level.  Equal spans settle all their windows at once, and only
where copies differ are single full windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.llm.stored import join_totals, stored
from collocate.llm.word_hashes import HashedWords, hashed_words, mix, range_hashes

_POSITION_BITS = 26


def _spans(words: HashedWords, length: int) -> tuple[np.ndarray, ...]:
    """(document, first window, end of windows, anchor hash, span hash) of every
    run of full windows that share their smallest half window."""
    half = (length + 1) // 2
    counts = np.diff(words.bounds)
    total = len(words.hashes)
    none = (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    if not len(counts) or counts.max() < length:
        return none
    at = np.arange(total - half + 1)
    anchors = range_hashes(words.hashes, at, at + half)
    # smallest half window of every full window, the leftmost one of equals
    low = (anchors >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS)) | at.astype(np.uint64)
    width, reach = length - half + 1, 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if width > reach:
        low = np.minimum(low[:len(low) - (width - reach)], low[width - reach:])
    anchor_at = (low & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)
    document = words.documents()[:len(anchor_at)]
    starts = np.arange(len(anchor_at))
    inside = starts + length <= words.bounds[document + 1]
    starts, anchor_at, document = starts[inside], anchor_at[inside], document[inside]
    new = np.ones(len(starts), bool)
    new[1:] = (anchor_at[1:] != anchor_at[:-1]) | (document[1:] != document[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    begin, end = starts[first], starts[last] + 1
    where = anchor_at[first]
    content = range_hashes(words.hashes, begin, end + length - 1)
    content = mix(content + (where - begin).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    document = document[first]
    base = words.bounds[document]
    return document, begin - base, end - base, anchors[where], content


def _span_rows(length: int):
    schema = ["doc_id", "version", "begin", "stop", "anchor", "span"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text")):
                document, begin, end, anchor, content = _spans(words, length)
                take = pa.array(document + words.first)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(take), batch.column("version").take(take),
                    pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32)),
                    pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))], schema)
    return rows


def _listed(spans: pa.ListScalar, settled: bool) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the spans of one document that are settled, or are not."""
    if not spans.is_valid:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    begin, end, flag = (spans.values.field(k).to_numpy(zero_copy_only=False) for k in range(3))
    return begin[flag == settled].astype(np.int64), end[flag == settled].astype(np.int64)


def _window_rows(length: int):
    """The single windows of the unsettled spans of each document."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("spans").is_valid())
            spans = batch.column("spans")
            for words in hashed_words(batch.column("text")):
                out = []
                for i in range(len(words)):
                    begin, end = _listed(spans[words.first + i], settled=False)
                    at = np.repeat(end - np.cumsum(end - begin), end - begin) \
                        + np.arange((end - begin).sum())
                    out.append(np.stack([np.full(len(at), i), at]))
                document, at = np.concatenate(out, axis=1)
                begin = words.bounds[document] + at
                hashes = range_hashes(words.hashes, begin, begin + length)
                take = pa.array(document + words.first)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(take), batch.column("version").take(take),
                    pa.array(at.astype(np.int32)), pa.array(hashes.view(np.int64))],
                    ["doc_id", "version", "begin", "window"])
    return rows


def _kept_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept_texts, totals, removed = [], [], []
            for text, spans, windows in zip(*map(batch.column, ("text", "spans", "windows")),
                                            strict=True):
                words = (text.as_py() or "").encode().split()
                totals.append(len(words))
                begin, end = _listed(spans, settled=True)
                if windows.is_valid:
                    at = windows.values.to_numpy()
                    begin, end = np.append(begin, at), np.append(end, at + 1)
                if len(begin):
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, begin, 1)
                    np.add.at(change, end + length - 1, -1)
                    gone = (np.cumsum(change[:-1]) > 0).tolist()
                    words = [w for w, g in zip(words, gone, strict=True) if not g]
                removed.append(totals[-1] - len(words))
                kept_texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                pa.array(kept_texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])
    return rows


def remove_repeated_sequences(docs: DataFrame, length: int = 50) -> DataFrame:
    """Drop every word in a window of ``length`` words that also starts in a
    document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id, n_words, n_removed, kept_text``
    (the kept words joined by one space).  Windows are judged on the input, so
    removals never hide other repeats.  A null text counts as empty; repeats
    inside one document stay; rows that share a ``doc_id`` count as one
    document's texts; a row without a ``doc_id`` neither loses words nor takes
    them from others.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.hash("text").alias("version"))
    row = ["doc_id", "version"]
    spans = (texts.where("doc_id is not null and text is not null")
             .mapInArrow(_span_rows(length), "doc_id long, version int, begin int, stop int, "
                                             "anchor long, span long"))
    # first level: only spans whose anchor also lies elsewhere go on
    anchors = spans.groupBy("anchor").agg(F.min("doc_id").alias("anchor_doc"),
                                          F.max("doc_id").alias("last_doc"),
                                          F.min("span").alias("low"), F.max("span").alias("high"))
    shared = anchors.where("anchor_doc < last_doc").drop("last_doc")
    repeated = stored(join_totals(spans, shared, "anchor").where("anchor_doc < doc_id or low < high")
                      .select(*row, "begin", "stop", "span", "anchor_doc",
                              F.expr("low < high").alias("varied")), "repeated-spans")
    # second level: equal spans are settled whole, varied ones by single windows
    firsts = (repeated.where("varied").groupBy("span").agg(F.min("doc_id").alias("span_doc")))
    judged = (join_totals(repeated, firsts, "span", "left")
              .withColumn("settled", F.expr("coalesce(span_doc, anchor_doc) < doc_id"))
              .groupBy(*row).agg(F.collect_list(F.struct("begin", "stop", "settled")).alias("spans")))
    windows = (texts.join(judged, row, "left").select(*row, "text", "spans")
               .mapInArrow(_window_rows(length), "doc_id long, version int, begin int, window long"))
    earliest = (windows.groupBy("window").agg(F.min("doc_id").alias("first_doc"),
                                              F.max("doc_id").alias("last_doc"))
                .where("first_doc < last_doc").drop("last_doc"))
    single = (join_totals(windows, earliest, "window").where("first_doc < doc_id")
              .groupBy(*row).agg(F.collect_list("begin").alias("windows")))
    return (texts.join(judged, row, "left").join(single, row, "left")
            .select("doc_id", "text", "spans", "windows")
            .mapInArrow(_kept_rows(length),
                        "doc_id long, n_words long, n_removed long, kept_text string"))


def kept_digest(docs: DataFrame, length: int = 50) -> DataFrame:
    """Counts and the SHA-256 of what :func:`remove_repeated_sequences` keeps."""
    kept = remove_repeated_sequences(docs, length)
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
