"""The network of associated words of each decade: central words, triangles and communities.

Two different words are linked where their pair has a positive score, which is the link's weight.
Some words have links to a large part of the vocabulary.  Tables of one row per word are broadcast where they
are measured to be small; otherwise such words' links are split over tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.operators.graph import connected_components
from collocate.operators.joins import is_small, join_totals
from collocate.operators.ranking import rank_score
from collocate.session import materialize, write_out

RESTART = 0.15
# largest relative change of any value that still counts as settled
SETTLED = 1e-4
STEPS_AT_ONCE = 4


def word_links(scores: DataFrame) -> DataFrame:
    """``(decade, word, other, weight)``, every link once from each side."""
    linked = scores.where((F.col("w1") != F.col("w2")) & (rank_score() > 0))
    ends = F.array(F.struct(F.col("w1").alias("word"), F.col("w2").alias("other")),
                   F.struct(F.col("w2").alias("word"), F.col("w1").alias("other")))
    return linked.select("decade", F.explode(ends).alias("end"), F.col("pmi").alias("weight")).select("decade", "end.*", "weight")


def _attach(small: bool) -> Callable[[DataFrame, DataFrame, list[str]], DataFrame]:
    """The join for tables of one row per word, by whether such a table is small."""
    return (lambda rows, lookup, on: rows.join(F.broadcast(lookup), on)) if small else join_totals


def central_words(scores: DataFrame) -> DataFrame:
    """``(decade, word, links, importance)``: PageRank over the weighted links of each decade.

    Plain iteration gains a factor of 0.85 a step.  As links count in both directions, Chebyshev's
    recurrence applies, which mixes each step with the one before and needs a third of the steps."""
    links = materialize(word_links(scores))
    words = links.groupBy("decade", "word").agg(F.count("*").alias("links"), F.sum("weight").alias("strength"))
    sizes = words.groupBy("decade").agg(F.count("*").alias("size"), F.sum("strength").alias("total"))
    words = materialize(words.join(F.broadcast(sizes), "decade"))
    attach = _attach(is_small(words))
    damped = (1 - RESTART) * F.col("weight") / F.col("strength")
    shares = attach(links, words.select("decade", "word", "strength"), ["decade", "word"]).select(
        "decade", "word", "other", damped.alias("share"), F.lit(0).alias("own"))
    # a word also hands its own values on to itself, so that one join and one sum make a step
    shares = materialize(shares.union(words.select("decade", "word", "word", F.lit(0.0), F.lit(1))))
    # a word's share of all weight is close to the solution
    state = words.select("decade", "word", (RESTART / F.col("size")).alias("base"),
                         (F.col("strength") / F.col("total")).alias("now"), F.lit(0.0).alias("before"))
    step, mix, change = 0, 1.0, 1.0
    while change > SETTLED:
        for _ in range(STEPS_AT_ONCE):
            step += 1
            mix = 1.0 if step == 1 else 1 / (1 - (1 - RESTART) ** 2 * mix / (2 if step == 2 else 4))
            own = lambda c: F.sum(F.col("own") * F.col(c)).alias(c)
            sums = attach(shares, state, ["decade", "word"]).groupBy("decade", F.col("other").alias("word")).agg(
                F.sum(F.col("share") * F.col("now")).alias("handed"), own("base"), own("now"), own("before"))
            state = sums.select("decade", "word", "base", "now", "before", (
                mix * (F.col("base") + F.col("handed") - F.col("before")) + F.col("before")).alias("next")).select(
                    "decade", "word", "base", F.col("next").alias("now"), F.col("now").alias("before"))
        state = materialize(state)
        change = state.agg(F.max(F.abs(F.col("now") - F.col("before")) / F.col("now"))).first()[0] or 0.0
    return attach(state.select("decade", "word", F.col("now").alias("importance")),
                  words.select("decade", "word", "links"), ["decade", "word"]).select("decade", "word", "links", "importance")


def _triangles(links: DataFrame, partners: DataFrame) -> DataFrame:
    """``(decade, corner, word, other)``: three words that are all linked, each triangle once.

    Every link points from the word with fewer links to the one with more (ties by word).  Each triangle is
    then found once, from its least linked word.  No word has many links that point away
    from it, so the pairs of such links stay few also around the most frequent words."""
    attach = _attach(is_small(partners))
    place = F.struct("partners", "word")
    ranked = attach(links.select("decade", "word", "other"), partners, ["decade", "word"]).select(
        "decade", place.alias("low"), F.col("other").alias("word"))
    upward = materialize(attach(ranked, partners, ["decade", "word"]).select("decade", "low", place.alias("high"))
                         .where("low < high").select("decade", "low.word", F.col("high.word").alias("other"),
                                                     F.col("high.partners").alias("size")))
    ends = [upward.select("decade", "word", F.struct("size", "other").alias(name)) for name in ("first", "second")]
    corners = (ends[0].join(ends[1], ["decade", "word"]).where("first < second")
               .select("decade", F.col("word").alias("corner"), F.col("first.other").alias("word"), F.col("second.other").alias("other")))
    return corners.join(upward.select("decade", "word", "other"), ["decade", "word", "other"])


def _linked_words(scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The links, and each word's number of partners."""
    links = materialize(word_links(scores))
    return links, materialize(links.groupBy("decade", "word").agg(F.count("*").alias("partners")))


def word_triangles(scores: DataFrame) -> DataFrame:
    """``(decade, word, partners, triangles, clustering)``: how many of a word's partners are linked."""
    links, partners = _linked_words(scores)
    counts = (_triangles(links, partners).select("decade", F.explode(F.array("corner", "word", "other")).alias("word"))
              .groupBy("decade", "word").agg(F.count("*").alias("triangles")))
    found = F.coalesce("triangles", F.lit(0))
    pairs = F.col("partners") * (F.col("partners") - 1) / 2
    return partners.join(counts, ["decade", "word"], "left").select(
        "decade", "word", "partners", found.alias("triangles"), F.when(pairs > 0, found / pairs).alias("clustering"))


def _numbered(words: DataFrame) -> DataFrame:
    """``words`` ``(decade, word)`` with ``number``: 0, 1, ... in their order, without gaps."""
    placed = materialize(materialize(words.orderBy("decade", "word")).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    before, starts = 0, []
    for index, size in placed.groupBy(part.alias("part")).agg(F.count("*")).orderBy("part").collect():
        starts += [F.lit(index).cast("bigint"), F.lit(before).cast("bigint")]
        before += size
    if not starts:
        return placed.withColumnRenamed("place", "number")
    number = F.create_map(*starts)[part] + F.col("place") - F.shiftleft(part, 33)
    return materialize(placed.select("decade", "word", number.alias("number")))


def _with_numbers(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``links`` with numbers for words, and the numbers ``(decade, word, number)`` in the order of the words."""
    numbers = _numbered(links.select("decade", "word").distinct())
    attach = _attach(is_small(numbers))
    for column in ("word", "other"):
        names = numbers.select("decade", F.col("word").alias(column), "number")
        links = attach(links, names, ["decade", column]).drop(column).withColumnRenamed("number", column)
    return materialize(links), numbers


def word_senses(scores: DataFrame) -> DataFrame:
    """``(decade, word, partner, circle, size)``: a word's partners in circles that are joined by links
    between partners, each named by its smallest word.

    Each triangle joins two partners of each of its words.  The partners of all words form one graph, whose
    nodes belong to one word each, so all circles are found together.  The words of all decades are numbered
    in their order, and a node is one number made of two, which keeps what the rounds exchange small."""
    links, numbers = _with_numbers(materialize(word_links(scores).select("decade", "word", "other")))
    attach = _attach(is_small(numbers))
    partners = materialize(links.groupBy("decade", "word").agg(F.count("*").alias("partners")))
    node = lambda word, partner: F.shiftleft(word, 32).bitwiseOR(F.col(partner))
    pairs = [F.struct(node(a, b).alias("src"), node(a, c).alias("dst"))
             for a, b, c in (("corner", "word", "other"), ("word", "corner", "other"), ("other", "corner", "word"))]
    joined = _triangles(links, partners).select(F.explode(F.array(*pairs)).alias("pair")).select("pair.*")
    alone = links.select(node("word", "other").alias("src")).select("src", F.col("src").alias("dst"))
    found = materialize(connected_components(materialize(joined.union(alone))))
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    second = lambda column: F.col(column).bitwiseAND(F.lit((1 << 32) - 1))
    circles = join_totals(found, sizes, ["component"]).select(
        F.shiftright("node", 32).alias("a"), second("node").alias("b"), second("component").alias("c"), "size")
    for number, name in (("a", "word"), ("b", "partner"), ("c", "circle")):
        names = numbers.select(F.col("number").alias(number), F.col("word").alias(name), *(["decade"] if number == "a" else []))
        circles = attach(circles, names, [number])
    return circles.select("decade", "word", "partner", "circle", "size")


# rounds for which it is drawn which words may move; further ones repeat them
TURNS = 63


def _move_words(links: DataFrame, words: DataFrame, seed: int) -> DataFrame:
    """``(decade, word, community)`` after each of ``words`` ``(decade, word, text, strength)`` joined the
    neighbouring community that raises modularity most, until hardly any word moves.

    In each round only half of the words may move, chosen anew by a hash, so that two
    neighbours do not keep swapping their communities.

    The links stay where they are in all rounds: with the word that chooses if the communities of all words fit a
    broadcast, else with its neighbour, whose community then reaches the word in sums."""
    whole = words.groupBy("decade").agg(F.sum("strength").alias("whole"))
    turns = F.expr(f"aggregate(sequence(1, {TURNS}), 0L, (drawn, turn) -> "
                   f"drawn | shiftleft(if(xxhash64(text, {seed}, turn) % 2 = 0, 1L, 0L), turn))")
    words = write_out(words.join(F.broadcast(whole), "decade").withColumn("turns", turns).drop("text"), "communities")
    limit = words.count() / 100
    state = words.select("word", "strength", F.col("word").alias("community"))
    small = is_small(state)
    attach = _attach(small)
    # a word is also linked to itself, so that its own community is always among its options
    ends = links.select("word", "other", "weight").union(words.select("word", "word", F.lit(0.0)))
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = attach(ends, words.drop("decade"), ["word"]).repartition(parts, "word" if small else "other").persist()
    own = F.col("word") == F.col("other")
    moved, turn = limit + 1, 0
    while moved > limit:
        may_move = F.shiftright("turns", turn % TURNS + 1).bitwiseAND(F.lit(1)) == 1
        turn += 1
        totals = state.groupBy("community").agg(F.sum("strength").alias("total"))
        now = state.select(F.col("word").alias("other"), "community")
        options = links.where(may_move | own).join(F.broadcast(now) if small else now, "other").groupBy("word", "community").agg(
            F.max("strength").alias("strength"), F.max("whole").alias("whole"), F.sum("weight").alias("weight"),
            F.max(own.cast("int")).alias("own"))
        # the word itself does not count towards the community that it would leave
        gain = F.col("weight") - F.col("strength") * (F.col("total") - F.col("own") * F.col("strength")) / F.col("whole")
        choice = F.struct(F.round(gain, 9).alias("gain"), "own", "community")
        state = write_out(attach(options, totals, ["community"]).groupBy("word").agg(
            F.max("strength").alias("strength"), F.max(choice).alias("best")).select(
                "word", "strength", "best.community", (F.col("best.own") == 0).alias("moved")), "communities")
        moved = state.agg(F.count_if("moved")).first()[0]
    links.unpersist()
    return state.select("word", "community")


def word_communities(scores: DataFrame, seed: int = 1) -> DataFrame:
    """``(decade, word, community, size)``: groups of words with more weight among themselves than
    their strengths alone explain (modularity), named by their smallest word.

    Words move between communities until none gains; then each community becomes one word of a smaller
    network, and so on while modularity rises.  Words are numbers meanwhile, which keeps the rounds small."""
    links, numbers = _with_numbers(write_out(word_links(scores), "communities"))
    texts = numbers.select(F.col("number").alias("word"), F.col("word").alias("text"))
    members = texts.select("word", F.col("word").alias("community"))
    attach = _attach(is_small(numbers))
    level, before = 0, -1.0
    while True:
        words = attach(links.groupBy("decade", "word").agg(F.sum("weight").alias("strength")), texts, ["word"])
        moved = _move_words(links.where("word != other"), words, seed + level)
        members = write_out(attach(members, moved.toDF("community", "next"), ["community"]).select(
            "word", F.col("next").alias("community")), "communities")
        links = write_out(attach(attach(links, moved.toDF("word", "next_word"), ["word"]), moved.toDF("other", "next_other"), ["other"])
                            .groupBy("decade", F.col("next_word").alias("word"), F.col("next_other").alias("other"))
                            .agg(F.sum("weight").alias("weight")), "communities")
        kept = _modularity(links)
        if kept - before < 0.001:
            break
        before, level = kept, level + 1
    members = attach(members, numbers.select("decade", F.col("word").alias("text"), F.col("number").alias("word")), ["word"])
    names = members.groupBy("community").agg(F.min("text").alias("name"), F.count("*").alias("size"))
    return join_totals(members, names, ["community"]).select(
        "decade", F.col("text").alias("word"), F.col("name").alias("community"), "size")


def _modularity(links: DataFrame) -> float:
    """Sum over decades of the modularity of a network whose words are communities."""
    inside = F.sum(F.when(F.col("word") == F.col("other"), F.col("weight")).otherwise(0.0))
    groups = links.groupBy("decade", "word").agg(inside.alias("inside"), F.sum("weight").alias("strength"))
    decades = groups.groupBy("decade").agg(F.sum("inside").alias("inside"), F.sum("strength").alias("whole"),
                                           F.sum(F.col("strength") * F.col("strength")).alias("squares"))
    return decades.agg(F.sum(F.col("inside") / F.col("whole") - F.col("squares") / (F.col("whole") * F.col("whole")))).first()[0] or 0.0
