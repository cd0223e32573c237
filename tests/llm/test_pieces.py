"""Segmentation against a search over all splits, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from collocate.llm.pieces import MARK, Decoder, Segmenter, Vocabulary, decode, encode, load_vocabulary

ODD = ["", " ", "  a  b ", "naïve café\n\n\ttab", "日本 \U0001f600 x", MARK, f"a{MARK}b {MARK}{MARK} c", "\x00\x7f",
       "the the the", "word " * 400, "x" * 3000]


def test_best_split_of_small_vocabulary():
    rng = random.Random(1)
    words = {"".join(rng.choice("abc" + MARK) for _ in range(rng.randrange(1, 4))) for _ in range(30)}
    words = {w for w in words if MARK not in w[1:].lstrip(MARK)} | {"a", "b", MARK}
    pieces = [(w, 300 + i, -rng.random() * 5) for i, w in enumerate(sorted(words))]
    segmenter = Segmenter(Vocabulary(pieces, list(range(256)), 400))
    score = {w: s for w, _, s in pieces}
    score.setdefault("c", segmenter.byte_score)
    by_id = {i: s for _, i, s in pieces} | {ord("c"): segmenter.byte_score}

    def best(text):
        return 0.0 if not text else max((score[text[:k]] + best(text[k:]) for k in range(1, 4)
                                         if text[:k] in score and k <= len(text)), default=-1e9)

    for _ in range(200):
        text = "".join(rng.choice("abc" + MARK) for _ in range(rng.randrange(9)))
        ids = [i for p in segmenter.parts.findall(text) for i in segmenter.segment(p)]
        assert sum(by_id[i] for i in ids) == pytest.approx(best(text))


def test_library_reads_the_ids_back():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    vocabulary = load_vocabulary(path)
    segmenter, decoder = Segmenter(vocabulary), Decoder(vocabulary)
    for text in ODD:
        ids = memoryview(segmenter.encode(text)).cast("i").tolist()
        assert decoder.decode(ids) == text
        if MARK not in text:
            assert library.decode(ids) == text


def test_frames_round_trip(spark):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate([*ODD, None])],
                                 "doc_id long, text string, token_ids string")
    rows = decode(encode(docs)).collect()
    assert len(rows) == len(ODD) + 1 and all(r.decoded == (r.text or "") for r in rows)
    assert decode(encode(docs.limit(0))).count() == 0
