"""Toxic text found by a support vector machine over a subsequence string kernel.

Two words are similar if they share many subsequences of three characters.  A
subsequence may skip up to two characters, each at a price, so an insult with
inserted or missing characters stays close to the plain one.

A few hundred *landmark* words span the feature space (Nyström's method): a
document is described by how close its words come to each landmark, and a linear
machine over those features, trained on labelled documents, tells toxic from
clean ones.  A logistic curve turns its margin into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collocate.llm.word_hashes import hashed_words

GAP_PRICE = 0.6
FLOOR = 0.45
#: Offsets of the second and third character, over at most five positions.
OFFSETS = [(a, b) for b in range(2, 5) for a in range(1, b)]
_FOLD = np.arange(256, dtype=np.int64)
_FOLD[65:91] += 32


def _subsequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray
                  ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(word, packed characters, weight) of all subsequences of the words.  A
    mark before and after each word lets its edges count."""
    size = ends - starts + 2
    word = np.repeat(np.arange(len(starts)), size)
    first = np.cumsum(size) - size
    place = np.arange(len(word)) - first[word]
    inner = (place > 0) & (place < size[word] - 1)
    chars = np.full(len(word), 1, np.int64)
    chars[inner] = _FOLD[data[(starts[word] + place - 1)[inner]]]
    for a, b in OFFSETS:
        whole = np.flatnonzero(place[:-b] + b < size[word[:-b]]) if len(word) > b else np.empty(0, np.int64)
        yield word[whole], chars[whole] << 16 | chars[whole + a] << 8 | chars[whole + b], GAP_PRICE ** (b - 2)


def _merged(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, word, weight): each distinct subsequence of each word once, by key."""
    count = max(len(starts), 1)
    parts = [(key * count + word, np.full(len(key), weight)) for word, key, weight in _subsequences(data, starts, ends)]
    entries, which = np.unique(np.concatenate([e for e, _ in parts]), return_inverse=True)
    return entries // count, entries % count, np.bincount(which, np.concatenate([w for _, w in parts]), len(entries))


@dataclass
class Landmarks:
    """Subsequences of the landmark words: ``bounds`` cut ``owners`` and
    ``weights`` by key, as most subsequences belong to few landmarks."""

    count: int
    present: np.ndarray
    keys: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, words: list[bytes]) -> Landmarks:
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        found, owners, weights = _merged(data, ends - [len(w) for w in words], ends)
        keys, bounds = np.unique(found, return_index=True)
        present = np.zeros(1 << 24, bool)
        present[keys] = True
        return cls(len(words), present, keys, np.append(bounds, len(found)), owners,
                   weights / np.sqrt(np.bincount(owners, weights ** 2, len(words)))[owners])

    def similarity(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
                   ) -> tuple[np.ndarray, np.ndarray]:
        """The words that are close to a landmark, and their [word, landmark]
        kernel values between 0 and 1."""
        own = np.zeros(len(starts))
        hits, rows, worth = [], [], []
        for word, key, weight in _subsequences(data, starts, ends):
            own += np.bincount(word, minlength=len(starts)) * weight ** 2
            near = self.present[key]
            hits.append(key[near])
            rows.append(word[near])
            worth.append(np.full(near.sum(), weight, np.float32))
        rows, hits, worth = map(np.concatenate, (rows, hits, worth))
        # words that share little with every landmark stay at 0
        strong = np.bincount(rows, worth ** 2, len(starts)) >= (FLOOR ** 2) * np.maximum(own, 1e-9)
        keep = strong[rows]
        rows, at, worth = rows[keep], np.searchsorted(self.keys, hits[keep]), worth[keep]
        near, row = np.unique(rows, return_inverse=True)
        times = self.bounds[at + 1] - self.bounds[at]
        entry = np.repeat(self.bounds[at + 1] - np.cumsum(times), times) + np.arange(times.sum())
        close = np.bincount(np.repeat(row, times) * self.count + self.owners[entry],
                            np.repeat(worth, times) * self.weights[entry], len(near) * self.count)
        close = close.reshape(-1, self.count).astype(np.float32)
        # a word's length counts a repeated subsequence once, with all its weight
        _, word, weight = _merged(data, starts[near], ends[near])
        length = np.sqrt(np.bincount(word, weight ** 2, len(near)))
        close /= np.maximum(length, 1e-9).astype(np.float32)[:, None]
        close[close < FLOOR] = 0
        some = close.any(axis=1)
        return near[some], close[some]


def _features(landmarks: Landmarks, column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, [document, landmark]): the closest word to each landmark."""
    for words in hashed_words(column, fold_case=True, slice_bytes=1 << 21):
        best = np.zeros((len(words), landmarks.count), np.float32)
        _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(first):
            near, close = landmarks.similarity(words.data, words.starts[first], words.ends[first])
            row = np.full(len(first), -1)
            row[near] = np.arange(len(near))
            active = row[which] >= 0
            document = words.documents()[active]
            if len(document):
                owners, begin = np.unique(document, return_index=True)
                best[owners] = np.maximum.reduceat(close[row[which[active]]], begin)
        yield words.first, best


@dataclass
class ToxicityModel:
    landmarks: Landmarks
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30)))


def _pick_landmarks(texts: list[str], labels: np.ndarray, count: int) -> list[bytes]:
    """The words most typical of toxic documents."""
    seen = Counter(), Counter()
    for text, label in zip(texts, labels, strict=True):
        seen[int(label)].update(set(text.lower().encode().split()))
    totals = [max((labels == k).sum(), 1) for k in (0, 1)]

    rate = {w: np.log((n + 0.1) / totals[1] / ((seen[0][w] + 0.5) / totals[0])) * np.sqrt(n)
            for w, n in seen[1].items() if n > 1 and 2 < len(w) < 40}
    return sorted((w for w in rate if rate[w] > 0), key=lambda w: (-rate[w], w))[:count] or [b"none"]


def _fit_margin(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 800) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, classes weighted
    alike, by accelerated gradient steps; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    sign = np.where(y == 1, 1.0, -1.0)
    share = np.where(y == 1, 0.5 / max((y == 1).sum(), 1), 0.5 / max((y == 0).sum(), 1))
    rate = 1 / (2 * np.linalg.norm(x * np.sqrt(share)[:, None], 2) ** 2 + penalty)
    w = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        slack = np.maximum(1 - sign * (x @ ahead), 0)
        gradient = -2 * x.T @ (share * sign * slack) + penalty * np.append(ahead[:-1], 0)
        after = ahead - rate * gradient
        w, ahead = after, after + step / (step + 3) * (after - w)
    return w


def train(texts: list[str], labels: list[int], landmark_count: int = 160,
          stands_for: tuple[float, float] = (1.0, 1.0)) -> ToxicityModel:
    """Fit the model on labelled texts (0 clean, 1 toxic).  A clean and a toxic text
    each stand for so many of their class in the probabilities."""
    y = np.array(labels, int)
    weight = np.array(stands_for)[y]
    weight /= max(weight.mean(), 1e-9) if len(y) else 1
    words = _pick_landmarks(texts, y, landmark_count)
    landmarks = Landmarks.of(words)
    x = np.concatenate([f for _, f in _features(landmarks, pa.array(texts, pa.string()))] or
                       [np.zeros((0, len(words)))]).astype(float)
    if len(set(labels)) < 2:
        share = (weight @ y + 0.5) / (len(y) + 1)
        return ToxicityModel(landmarks, np.zeros(len(words)), float(np.log(share / (1 - share))))
    # Nyström: whiten by the landmarks' own kernel
    data, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum([len(w) for w in words])
    near, close = landmarks.similarity(data, ends - [len(w) for w in words], ends)
    kernel = np.eye(len(words))
    kernel[near] = close
    values, vectors = np.linalg.eigh((kernel + kernel.T) / 2)
    whiten = vectors / np.sqrt(np.maximum(values, 0.05)) @ vectors.T
    w = _fit_margin(x @ whiten, y)
    margin = x @ whiten @ w[:-1] + w[-1]
    # logistic curve over the margin, classes as frequent as in what the texts stand for
    a, b = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * margin + b, -30, 30)))
        s, miss = weight * p * (1 - p) + 1e-6, weight * (p - y)
        slope = np.array([(miss * margin).sum() + 0.01 * a, miss.sum()])
        curve = np.array([[(s * margin ** 2).sum() + 0.01, (s * margin).sum()], [(s * margin).sum(), s.sum() + 1e-6]])
        a, b = np.array([a, b]) - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return ToxicityModel(landmarks, a * (whiten @ w[:-1]), float(a * w[-1] + b))


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, sample: int = 6000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    The model learns from at most ``sample`` labelled documents where
    ``learn_from`` (over ``doc_id``) holds: up to half of them toxic, picked by
    a hash of their id.  Probabilities follow the share of toxic documents among
    all that it could learn from, not in this sample.  Texts are scored whole; null texts count as empty.  A
    document with contradicting labels is left out of training.
    """
    toxic = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
             .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most and toxic in (0, 1)"))
    known = toxic.where(learn_from).select("doc_id", "toxic")
    picked = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2) for k in (0, 1)]
    rows = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
            .select("text", "toxic", "doc_id").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]))
    totals = dict(known.groupBy("toxic").count().collect())
    stands_for = tuple(max(totals.get(k, 0) / max(sample // 2, 1), 1.0) for k in (0, 1))
    model = train(rows["text"].to_pylist(), rows["toxic"].to_pylist(), stands_for=stands_for)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, features in _features(model.landmarks, batch.column("text")):
                own = batch.slice(first, len(features))
                scores = model.score(features)
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), own.column("held_out"), pa.array(scores.astype(float)),
                     pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        (~F.coalesce(learn_from, F.lit(False))).alias("held_out"))
            .mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int"))
