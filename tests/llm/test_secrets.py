"""Secret scans against Python's own matching.  All credentials are made up."""

from __future__ import annotations

import hashlib
import random
import re

from collocate.llm import secrets
from collocate.session import fresh_dir

BASE = {
    "assign": (re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.I | re.A), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20), "hex": (re.compile("[0-9a-f]+"), 0, 24)}


def direct(text):
    found = [(m.start(), i, kind, m.end()) for i, (kind, (pattern, group, least)) in enumerate(BASE.items())
             for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return [f"{k}:{a}:{b}" for a, _, k, b in sorted(found)]


def test_base_findings_match_direct_search(spark):
    rng = random.Random(4)
    parts = ["secret", "Token", "API_KEY", "apikey", " ", "=", ":", "'", '"', "abcdef", "x1", "é", "AKIA", "Z9" * 9,
             "0a" * 13, "\n", "\U0001f600", "f"]
    texts = [None, "", "secret=token : abcdefgh", "AKIA" + "Q" * 16] + [
        "".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(300)]
    docs = spark.createDataFrame([(i % 290, t, "s") for i, t in enumerate(texts)],
                                 "doc_id long, text string, findings string")
    scanned = secrets.scan(docs)
    assert scanned.count() == len(texts)
    for r in secrets.summarise(scanned.withColumn("doc_id", scanned.text)).collect():
        want = direct(r.doc_id)
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), r.doc_id
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(
            sum(w.startswith(k) for w in want) for k in ("assign", "access", "hex"))


def test_ledger_scans_only_what_is_new(spark):
    ledger = fresh_dir(spark, "ledger")
    docs = spark.createDataFrame([(1, "password = hunter22"), (2, "password = hunter22"), (3, "x")],
                                 "doc_id long, text string")
    assert secrets.update_ledger(docs, ledger).count() == 2
    more = docs.union(spark.createDataFrame([(4, "ghp_" + "a" * 40)], docs.schema))
    assert secrets.update_ledger(more, ledger).count() == 3
    raised = (secrets.Rule("assign", 2, "hunter[0-9]", "hunter"),)
    assert secrets.update_ledger(more, ledger, raised).where("array_contains(rules, 'assign:2')").count() == 3
    assert secrets.update_ledger(more, ledger, raised).count() == 6


def test_raised_rule_replaces_its_old_findings(spark):
    ledger = fresh_dir(spark, "ledger")
    docs = spark.createDataFrame([(1, "abc 123", "b")], "doc_id long, text string, blob string")
    old, new = (secrets.Rule("code", v, p, p) for v, p in ((1, "[a-z]+"), (2, "[0-9]+")))
    ends = lambda rule: [[f.end for f in r.findings] for r in secrets.scan(docs, ledger, (rule,)).collect()]
    assert [ends(old), ends(new), ends(old)] == [[[3]], [[7]], [[3]]]
    assert secrets.redact(secrets.scan(docs, ledger, (new,))).collect() == [(1, "abc [secret]", "b")]


def test_text_with_very_many_findings(spark):
    # made-up hexadecimal strings, with characters of several bytes between
    text = "".join(f"é\U0001f600{i:024x} {'-' * (i % 3000 == 0) * 5000}" for i in range(20_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = secrets.redact(secrets.scan(docs)).first()
    assert row.text == re.sub("[0-9a-f]{24,}", "[secret]", text)


def test_redaction(spark):
    text = "é password: hunter22, then https://me:pw@host/ and AKIA" + "Q" * 16
    docs = spark.createDataFrame([(1, text), (2, "clean"), (3, None)], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in secrets.redact(secrets.scan(docs)).collect()}
    assert texts == {1: "é [secret], then [secret]host/ and [secret]", 2: "clean", 3: None}
    assert secrets.redact(secrets.scan(docs.limit(0))).count() == 0


def test_redaction_covers_the_whole_private_key(spark):
    # made-up keys: no real key has such a body
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body = "\n".join(["MadeUp+/" * 8] * 2000 + ["Short0=="])
    header = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n"
    texts = [f"a {begin}\n{body}\n{end} b", f"a {begin}\n{header}\n{body}\n{end} b {begin}\n{body}\n{end} c",
             f"a {begin}\n{body}\n\nmore text", f"a {begin}\n{header}\n{body}", f"a {begin} is how a key starts"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in secrets.redact(secrets.scan(docs)).collect()}
    assert got == {0: "a [secret] b", 1: "a [secret] b [secret] c", 2: "a [secret]\n\nmore text", 3: "a [secret]",
                   4: "a [secret] is how a key starts"}
