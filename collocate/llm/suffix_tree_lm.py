"""A probabilistic suffix tree over words.

A document is a sequence of lower-cased words and one end mark.  The next word
depends on the longest retained context: up to ``DEPTH`` words before it, or
the document's start.

* The root holds smoothed word frequencies over the whole training corpus.
* Every sequence of up to ``DEPTH + 1`` words that occurs ``min_count`` times is
  in the tree, so the tree grows with the corpus.  Sequences are counted by length:
  only those whose two shorter parts are frequent can be frequent themselves.
* A context stays if its distribution diverges from its parent's (the context
  without its oldest word) by at least ``min_bits`` over its occurrences.
* Words that a context does not list keep their parent's proportions within
  the probability that the listed ones leave.

The probability of a word is thus a product along its contexts, and a document's
score a sum over the sequences in it.  The tree is a table of what each sequence
adds.  Its most frequent rows are looked up in each task, all others by a join.

Scores are log10 probabilities of whole documents; words that training never
saw form one unknown word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collocate.llm.stored import join_totals, stored
from collocate.llm.word_hashes import HashedWords, grouped_words, hashed_words, mix

DEPTH = 3
_END, _START = np.uint64(1), np.uint64(2)
# sequences counted together by one task, and bits of a key filter
_COUNTED, _FILTER_BITS = 2_000_000, 27


@dataclass
class KeyFilter:
    """A bitmap of fixed size: false for most keys that a table lacks, never for one it has."""

    bits: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> KeyFilter:
        """From the first column of ``keys``."""
        place = F.col(keys.columns[0]).bitwiseAND((1 << _FILTER_BITS) - 1)
        parts = (keys.select(F.shiftright(place, 15).alias("part"), place.bitwiseAND(32767).alias("bit"))
                 .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
        bits = np.zeros((1 << _FILTER_BITS - 15, 4096), np.uint8)
        for part, packed in parts:
            bits[part] = np.frombuffer(packed, np.uint8)
        return cls(bits.ravel())

    def has(self, keys: np.ndarray) -> np.ndarray:
        place = keys & np.uint64((1 << _FILTER_BITS) - 1)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _lines(words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
    """All words with a start and an end mark around each document, and their documents."""
    n = len(words)
    at = words.bounds[1:] + np.arange(n)
    line = np.insert(words.hashes, words.bounds[1:], _END) if n else words.hashes
    line = np.insert(line, np.concatenate([[0], at[:-1] + 1]) if n else [], _START)
    return line, np.repeat(np.arange(n), np.diff(words.bounds) + 2)


def _joined(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """The keys of sequences, from those of all but their last and all but their first word."""
    return mix(contexts * np.uint64(3) + suffixes)


def _sequences(line: np.ndarray, size: int) -> np.ndarray:
    """A key for the ``size`` words from each place on; a single word's is its hash."""
    for _ in range(size - 1):
        line = _joined(line[:-1], line[1:])
    return line


def _whole(document: np.ndarray, size: int) -> np.ndarray:
    """Whether the ``size`` words from each place on lie in one document."""
    return document[:max(len(document) - size + 1, 0)] == document[size - 1:]


def _find(sorted_keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value lies in ``sorted_keys``, and whether it does."""
    if not len(sorted_keys):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return at, sorted_keys[at] == values


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (64-bit hash) and ``count`` of every distinct word of ``docs``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in grouped_words(batch.column("text"), fold_case=True):
                found, counts = np.unique(words.hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)],
                                                 ["word", "count"])

    return docs.select("text").mapInArrow(rows, "word long, count long").groupBy("word").agg(
        F.sum("count").alias("count"))


def _frequent(docs: DataFrame, size: int, min_count: int, total: int, shorter: KeyFilter) -> DataFrame:
    """``gram, count, context, suffix`` of every sequence of ``size`` words that occurs
    ``min_count`` times; the last two are the keys without its last and its first word."""
    parts = total // _COUNTED + 1

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in grouped_words(batch.column("text"), fold_case=True):
                line, document = _lines(words)
                keys = _sequences(line, size - 1)
                likely = shorter.has(keys)
                at = np.flatnonzero(likely[:-1] & likely[1:] & _whole(document, size))
                found, first, counts = np.unique(_joined(keys[at], keys[at + 1]), return_index=True, return_counts=True)
                at = at[first]
                part = ((found >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                own, start = np.unique(part, return_index=True)
                # equal contexts side by side compress well
                rows = [r[np.argsort(keys[at[r]])] for r in np.split(np.arange(len(at)), start[1:])[:len(own)]]
                pack = lambda values, rows=rows: pa.array([values[r].tobytes() for r in rows], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own), pack(keys[at]), pack(keys[at + 1]), pack(counts.astype(np.uint32))],
                    ["part", "contexts", "suffixes", "counts"])

    def add(table: pa.Table) -> pa.Table:
        contexts, suffixes, counts = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (
            ("contexts", np.uint64), ("suffixes", np.uint64), ("counts", np.uint32)))
        grams = _joined(contexts, suffixes)
        order = np.argsort(grams)
        grams = grams[order]
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        sums = np.add.reduceat(counts[order].astype(np.int64), first)
        often = sums >= min_count
        one = order[first[often]]
        return pa.table({"gram": grams[first[often]].view(np.int64), "count": sums[often],
                         "context": contexts[one].view(np.int64), "suffix": suffixes[one].view(np.int64)})

    return (docs.select("text").mapInArrow(slices, "part long, contexts binary, suffixes binary, counts binary")
            .groupBy("part").applyInArrow(add, "gram long, count long, context long, suffix long"))


def grow(docs: DataFrame, words: DataFrame, total: int, min_count: int = 10, min_bits: float = 30.0,
         discount: float = 0.75) -> DataFrame:
    """The tree over ``docs`` of ``total`` tokens: ``key, count, change``, where a
    sequence changes the log10 probability of a text by ``change`` each time.

    ``words`` has ``gram, count, p`` of every word and mark.  A single word's key as
    a context is the complement of its hash.
    """
    tree, level, shorter = None, words, words.where(F.col("count") >= min_count)
    for size in range(2, DEPTH + 2):
        shorter = stored(_frequent(docs, size, min_count, total, KeyFilter.of(shorter.select("gram"))), "frequent-sequences")
        rows = (shorter
                .join(level.select(F.col("gram").alias("suffix"), F.col("p").alias("before")), "suffix")
                .join(level.select(F.col("gram").alias("context"), F.col("count").alias("total")), "context")
                .withColumn("own", (F.col("count") - discount) / F.col("total")))
        rows = stored(rows.select("gram", "context", "count", "total", "before", "own"), "tree-level")
        share = lambda c: F.greatest(1 - F.sum(c), F.lit(1e-3))
        contexts = (rows.groupBy("context").agg(
            F.first("total").alias("times"), F.sum("count").alias("listed"), share("own").alias("rest"), share("before").alias("rest_before"),
            F.sum(F.col("count") * F.log2(F.col("own") / F.col("before"))).alias("bits"), F.sum("own").alias("sum"))
            .where(F.col("bits") + (F.col("times") - F.col("listed")) * F.log2(F.col("rest") / F.col("rest_before")) >= min_bits)
            .withColumn("scale", F.least(F.lit(1.0), 1 / (F.col("sum") + F.col("rest"))))
            .select("context", "times", "scale", (F.col("rest") * F.col("scale") / F.col("rest_before")).alias("left")))
        contexts = stored(contexts, "contexts")
        level = stored(join_totals(rows, contexts, "context", "left").select(
            "gram", "count", F.coalesce(F.col("own") * F.col("scale"), "before").alias("p"),
            (F.log10(F.col("own") * F.col("scale") / F.col("before")) - F.log10("left")).alias("change")), "probabilities")
        key = F.bitwise_not("context") if size == 2 else F.col("context")
        added = (level.where("change is not null").select(F.col("gram").alias("key"), "count", "change")
                 .union(contexts.select(key, "times", F.log10("left"))))
        tree = added if tree is None else tree.union(added)
    # a sequence may both end in a listed word and be a context
    return tree.groupBy("key").agg(F.max("count").alias("count"), F.sum("change").alias("change"))


@dataclass
class _Lookup:
    """What each task holds: the most frequent words and rows of the tree, sorted
    by key, and a filter for the tree's other rows."""

    words: np.ndarray
    counts: np.ndarray
    keys: np.ndarray
    changes: np.ndarray
    others: KeyFilter | None


def _sorted_columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, values = table[0].to_numpy().view(np.uint64), table[1].to_numpy()
    order = np.argsort(keys)
    return keys[order], values[order]


def _score_rows(known: _Lookup):
    """Per document one row of sums over what the task holds, then one row for each
    other word (``frequent_log`` null) and each other sequence of the tree."""
    names = ["doc_id", "learn", "row_key", "word", "times", "frequent", "frequent_log", "change"]
    known_logs = np.log10(known.counts + 0.5)

    def details(keys: pa.RecordBatch, document: np.ndarray, hashes: np.ndarray, log: float | None) -> pa.RecordBatch:
        found, which = np.unique(hashes, return_inverse=True)
        pairs, times = np.unique(document * max(len(found), 1) + which, return_counts=True)
        own = keys.take(pa.array(pairs // max(len(found), 1)))
        return pa.RecordBatch.from_arrays([
            *own.columns, pa.array(found[pairs % max(len(found), 1)].view(np.int64)), pa.array(times),
            pa.nulls(len(pairs), pa.int64()), pa.array([log] * len(pairs), pa.float64()), pa.nulls(len(pairs), pa.float64())], names)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.select(["doc_id", "learn", "row_key"])
            for words in hashed_words(batch.column("text"), fold_case=True):
                n, document = len(words), words.documents()
                at, frequent = _find(known.words, words.hashes)
                logs = np.where(frequent, known_logs[at] if len(known.words) else 0.0, 0.0)
                keys = own.slice(words.first, n)
                line, owner = _lines(words)
                change = np.zeros(n)
                for size in range(1, DEPTH + 2):
                    whole = _whole(owner, size)
                    line = line if size == 1 else _sequences(line, 2)
                    grams, of = (~line if size == 1 else line)[whole], owner[:len(whole)][whole]
                    place, hit = _find(known.keys, grams)
                    change += np.bincount(of[hit], known.changes[place[hit]], n)
                    if known.others:
                        other = ~hit & known.others.has(grams)
                        yield details(keys, of[other], grams[other], 0.0)
                yield pa.RecordBatch.from_arrays([
                    *keys.columns, keys.column("row_key"), pa.array(np.diff(words.bounds)),
                    pa.array(np.bincount(document, frequent, n).astype(np.int64)),
                    pa.array(np.bincount(document, logs, n).astype(float)), pa.array(change)], names)
                yield details(keys, document[~frequent], words.hashes[~frequent], None)
    return rows


def score_documents(docs: DataFrame, learn_from: Column, frequent_share: float = 1e-6,
                    min_count: int = 10, held: int = 2_000_000) -> DataFrame:
    """Score every document of ``docs`` (``doc_id, text``) with a tree grown from
    the rows where ``learn_from`` holds (null counts as false).

    Returns per input row: ``doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score`` (log10 probability under smoothed word frequencies) and
    ``score`` (under the tree).  A null text counts as empty, which is the end
    mark alone.  Words with a share of at least ``frequent_share`` of the
    training tokens (so ``1 / frequent_share`` words at most) are looked up in
    each task, all others by a join.  So are the ``held`` most frequent rows of the
    tree and its others.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(learn_from, F.lit(False)).alias("learn"))
    learned = docs.where("learn")
    vocabulary = stored(word_counts(learned), "vocabulary")
    n_docs = learned.count()
    n_words, distinct = vocabulary.agg(F.sum("count"), F.count("*")).first()
    total = (n_words or 0) + n_docs
    mass = total + 0.5 * (distinct + (n_docs > 0) + 1)
    common = vocabulary.where(F.col("count") >= frequent_share * total).select("word", "count").toArrow()
    marks = docs.sparkSession.createDataFrame([(int(_END), n_docs), (int(_START), n_docs)], "word long, count long")
    units = vocabulary.union(marks).select(F.col("word").alias("gram"), "count", ((F.col("count") + 0.5) / mass).alias("p"))
    tree = stored(grow(learned, units, total, min_count), "suffix-tree")
    # the smallest power of two that few enough rows reach
    sizes = tree.groupBy(F.floor(F.log2("count")).alias("power")).count().orderBy(F.desc("power")).collect()
    within = np.cumsum([r["count"] for r in sizes]) <= held
    least = 2 ** int(min((r.power for r, fits in zip(sizes, within, strict=True) if fits), default=62))
    often = tree.where(F.col("count") >= least).select("key", "change").toArrow()
    others = tree.where(F.col("count") < least).select("key", "change")
    lookup = _Lookup(*_sorted_columns(common), *_sorted_columns(often), None if within.all() else KeyFilter.of(others))
    parts = docs.withColumn("row_key", F.xxhash64("doc_id", "text")).mapInArrow(
        _score_rows(lookup), "doc_id long, learn boolean, row_key long, word long, times long, frequent long, "
                             "frequent_log double, change double")
    rare = (vocabulary.where(F.col("count") < frequent_share * total)
            .select(F.col("word").alias("key"), "count", F.lit(0.0).alias("added")))
    if lookup.others:
        rare = rare.union(others.select("key", F.lit(None).cast("long"), "change"))
    whole = F.col("change").isNotNull()
    is_word = F.col("frequent_log").isNull()
    log = F.when(is_word, F.log10(F.coalesce("count", F.lit(0)) + 0.5) * F.col("times")).otherwise(F.col("frequent_log"))
    known = F.when(whole, F.col("frequent")).when(is_word & F.col("count").isNotNull(), F.col("times"))
    change = F.when(whole, F.col("change")).otherwise(F.coalesce("added", F.lit(0.0)) * F.col("times"))
    # equal rows share a key: their sums are divided by the number of copies,
    # and each copy gets its row back
    sums = (parts.join(rare, (F.col("word") == F.col("key")) & ~whole, "left")
            .groupBy("row_key", "doc_id", "learn")
            .agg(F.count("change").alias("copies"), F.sum(F.when(whole, F.col("times"))).alias("words"),
                 F.sum(known).alias("known"), F.sum(log).alias("log"), F.sum(change).alias("change")))
    n_tokens = F.expr("words div copies + 1")
    base = F.col("log") / F.col("copies") + float(np.log10(n_docs + 0.5)) - n_tokens * float(np.log10(mass))
    return (sums.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("doc_id", (~F.col("learn")).alias("held_out"), n_tokens.alias("n_tokens"),
                    F.expr(f"known div copies + {int(n_docs > 0)}").alias("n_known"),
                    F.lit(int(total)).cast("long").alias("train_tokens"), base.alias("base_score"),
                    (base + F.col("change") / F.col("copies")).alias("score")))
