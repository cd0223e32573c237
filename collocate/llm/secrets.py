"""Secret scanning over a ledger of content-addressed texts.

Every text version is a *blob*, named by the SHA-256 of its content.  The ledger
has a row for each blob scanned: the rule versions used and what they found.  A
scan joins the documents' blobs to it, matches only the pairs of blob and rule
version it has not seen, appends their findings, and joins all findings back to
every document that holds the blob.  Raising a rule's version scans old blobs
again for that rule alone.

Matching stays inside Spark SQL: splitting a text at a pattern gives the pieces
between matches, whose lengths place every match.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collocate import fs
from collocate.llm.stored import join_totals
from collocate.session import fresh_dir


@dataclass(frozen=True)
class Rule:
    """A kind of secret, found by a Java regular expression that matches no empty
    text.  Matches whose ``group`` is shorter than ``min_length`` are dropped.
    ``hint`` is a cheap pattern that every text with a match holds."""

    kind: str
    version: int
    pattern: str
    hint: str
    group: int = 0
    min_length: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}:{self.version}"


# A private key reaches to its END line.  Where that is missing, it reaches over its
# header lines and base64 lines, the last of which may be short.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    r"(?:[^-]*+(?:-{1,4}+[^-]++)*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
    r"|(?:\R[A-Za-z0-9-]++:\x20[^\r\n]*+)*+(?:(?:\s|\\[nr])++[A-Za-z0-9+/]{40,}+={0,2}+)*+"
    r"(?:\R[A-Za-z0-9+/]++={0,2}+(?=\h*+(?:\R|\z)))?+)")

# The order decides between findings that start at the same place.
RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         "(?i:passw|secret|token|api_?key)", 2, 6),
    Rule("access", 1, "AKIA[A-Z0-9]{16,}", "AKIA"),
    Rule("hex", 1, "[0-9a-f]{24,}", "[0-9a-f]{24}"),
    Rule("private_key", 2, _PRIVATE_KEY, "PRIVATE KEY"),
    Rule("bearer", 1, r"(?i:bearer)\x20+[A-Za-z0-9._~+/-]{20,}=*", "(?i:bearer)"),
    Rule("platform_token", 1, "gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}",
         "gh[pousr]_|xox[abprs]-|AIza"),
    Rule("url_login", 1, r"[a-z]{2,12}://[^\s/:@]{1,200}:[^\s/@]{1,200}@", "://"),
)
BASE_KINDS = ("assign", "access", "hex")
FINDINGS = "array<struct<start:int,place:int,kind:string,end:int,version:int,covered:int>>"
# characters in which a text is cut to reach any place in it quickly
BLOCK = 1024


def _matches(rule: Rule, place: int) -> Column:
    """Matches of ``rule`` in the column ``text``, in order: the characters since
    the match before, the match's own, and those of the group that decides."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    sizes = lambda group: F.transform(F.regexp_extract_all(text, pattern, F.lit(group)), F.length)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    # the last piece has no match after it
    pieces = F.filter(F.arrays_zip(gaps.alias("gap"), sizes(0).alias("size"), sizes(rule.group).alias("part")),
                      lambda m: m["size"].isNotNull())
    matches = F.transform(pieces, lambda m, i: F.struct(
        F.lit(place).alias("place"), i.alias("nth"), m["gap"].alias("gap"), m["size"].alias("size"),
        (m["part"] >= rule.min_length).alias("counts")))
    return F.when(F.array_contains("todo", rule.key) & text.rlike(rule.hint), matches).otherwise(
        F.array().cast("array<struct<place:int,nth:int,gap:int,size:int,counts:boolean>>"))


def blob_name(text: str = "text") -> Column:
    """The content address of a text; null and empty texts share one."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def update_ledger(docs: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger in ``ledger_dir`` lacks for the texts of ``docs``,
    append it, and return the ledger: ``blob, rules, findings``.

    Each blob is scanned once however many documents hold it.  A row is written
    with its rule versions and findings together, so a stopped run leaves no
    blob marked as scanned without its findings.
    """
    spark = docs.sparkSession
    current = F.array(*(F.lit(r.key) for r in rules))
    blobs = docs.select(blob_name().alias("blob"), "text").groupBy("blob").agg(F.any_value("text").alias("text"))
    if fs.exists(spark, f"{ledger_dir}/_SUCCESS"):
        seen = (spark.read.parquet(ledger_dir).groupBy("blob")
                .agg(F.flatten(F.collect_list("rules")).alias("seen")))
        blobs = blobs.join(seen, "blob", "left").withColumn(
            "todo", F.array_except(current, F.coalesce("seen", F.array().cast("array<string>"))))
    else:
        blobs = blobs.withColumn("todo", current)
    matches = (blobs.where(F.size("todo") > 0)
               .select("blob", "todo", F.explode_outer(F.concat(*(_matches(r, i) for i, r in enumerate(rules)))).alias("m")))
    # a match starts after all gaps and matches before it
    so_far = Window.partitionBy("blob", "m.place").orderBy("m.nth")
    kinds, versions = (F.array(*(F.lit(getattr(r, name)) for r in rules)) for name in ("kind", "version"))
    finding = F.struct((F.col("end") - F.col("m.size")).alias("start"), F.col("m.place").alias("place"),
                       F.get(kinds, F.col("m.place")).alias("kind"), "end", F.get(versions, F.col("m.place")).alias("version"))
    (matches.withColumn("end", F.sum(F.col("m.gap") + F.col("m.size")).over(so_far).cast("int"))
     .groupBy("blob").agg(F.any_value("todo").alias("rules"),
                          F.array_sort(F.collect_list(F.when(F.col("m.counts"), finding))).alias("findings"))
     .write.mode("append").parquet(ledger_dir))
    return spark.read.parquet(ledger_dir)


def scan(docs: DataFrame, ledger_dir: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``findings``: every secret in its whole ``text`` under the
    current rule versions, by start, then rule order; an empty array if none.

    Each finding has its ``start``, ``end``, ``kind`` and rule ``version``, and in
    ``covered`` the furthest end of those before it.  Without a ``ledger_dir`` the
    scan keeps a ledger of its own.  A column named ``findings`` is replaced; null
    texts count as empty.
    """
    ledger = update_ledger(docs, ledger_dir or fresh_dir(docs.sparkSession, "secret-ledger"), rules)
    docs = docs.drop("findings")
    # longer than any other column's name, so a name of its own
    key = max(docs.columns, key=len) + "_blob"
    before = Window.partitionBy("blob").orderBy("start", "place", "end").rowsBetween(Window.unboundedPreceding, -1)
    current = F.concat_ws(":", "kind", "version").isin(*(r.key for r in rules))
    # the order of the rules may have changed since a finding was stored
    place = F.array_position(F.array(*(F.lit(r.kind) for r in rules)), F.col("kind")).cast("int") - 1
    found = (ledger.select("blob", F.explode("findings").alias("f")).select("blob", "f.*").where(current)
             .withColumn("place", place).distinct()
             .withColumn("covered", F.coalesce(F.max("end").over(before), F.lit(0)))
             .groupBy("blob").agg(F.array_sort(F.collect_list(F.struct(
                 "start", "place", "kind", "end", "version", "covered"))).alias("findings")))
    return join_totals(docs.withColumn(key, blob_name()), found.withColumnRenamed("blob", key), key, "left").drop(key).withColumn(
        "findings", F.coalesce("findings", F.array().cast(FINDINGS)))


def redact(scanned: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every finding in ``text`` by ``mark`` (overlapping ones by a single
    mark) and drop the column ``findings``."""
    def piece(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        near = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
        return F.substring(near, start - first * BLOCK + 1, end - start)

    def clean(blocks: Column) -> Column:
        kept = F.transform("findings", lambda f: F.when(
            f["start"] >= f["covered"], F.concat(piece(blocks, f["covered"], f["start"]), F.lit(mark))).otherwise(""))
        last = F.array_max(F.transform("findings", lambda f: f["end"]))
        return F.concat(F.array_join(kept, ""), F.substring(F.col("text"), last + 1, F.length("text")))

    # inside the function the blocks are computed once a text, not once a finding
    blocks = F.array(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)))
    return scanned.withColumn("text", F.when(F.size("findings") > 0, F.get(F.transform(blocks, clean), F.lit(0)))
                              .otherwise(F.col("text"))).drop("findings")


def summarise(scanned: DataFrame) -> DataFrame:
    """Per document the number of base findings, their digest and all spans."""
    def joined(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(
            ":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")

    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("findings", lambda f: f["kind"].isin(*BASE_KINDS))
    return scanned.select("doc_id", *map(count, BASE_KINDS),
                          F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                          joined(F.col("findings")).alias("spans"))
