"""Quality counts against a direct count, and host verdicts on invented hosts."""

from __future__ import annotations

import random
import re

from collocate.llm.quality import judge


def direct_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_counts_match_direct_count(spark):
    rng = random.Random(5)
    texts = [None, "", "\n\n", " a\n a\na\n", "é é é é", "x|y z ## \x0b$", "a b c a b c a b"]
    texts += ["".join(rng.choice(["ab", "é", " ", "\n", "#", "c ", " ", "\t"])
                      for _ in range(rng.randrange(160))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "h", 5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, kept int")
    got = {r.doc_id: r for r in judge(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r, want = got[i], direct_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])


def test_hosts_decide_soft_failures(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    symbols = clean + " ###########"
    rows = [("bad", symbols)] * 300 + [("good", clean)] * 300 + [("good", symbols), ("new", symbols), (None, clean)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                 "doc_id long, source string, text string")
    kept = {(r.source, r.text == symbols): r.kept for r in judge(docs).collect()}
    assert kept[("bad", True)] is False
    assert kept[("good", True)] is True and kept[("good", False)] is True and kept[(None, False)] is True


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_extra_columns_keep_their_values(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 7, "k")],
                                 "doc_id long, text string, source string, failed_hard_rate int, host_key string")
    row = judge(docs).first()
    assert (row.failed_hard_rate, row.host_key, row.kept) == (7, "k", False)
