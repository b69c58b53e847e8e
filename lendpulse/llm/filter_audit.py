"""What each text filter removes, in every order of the filters, and its fair share of the removals.

A filter's effect depends on the filters before it. Rows are therefore counted
once by the set of filters that they fail. That gives the removals of every
coalition (set of filters), and the difference between two coalitions is what
one more filter removes. A filter's fair share is its Shapley value: the
solution of a least-squares problem over all coalitions, weighted by the Shapley
kernel, whose shares must add up to the removals of all filters together.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendpulse.llm.common import stored, table

#: White space between words.
_SPACE = r"[\x20\x09-\x0D]+"


def shapley_weights(players: int) -> list[list[int]]:
    """For each player, the factor of every coalition's value in the player's Shapley value, times ``players`` factorial.

    The weighted normal equations with one multiplier for the constraint are
    solved exactly, for all possible values at once. Coalitions are numbered by
    their members' bits. At least two players are needed.
    """
    size, everyone = players + 1, (1 << players) - 1
    rows = [[Fraction(0)] * (size + everyone + 1) for _ in range(size)]
    for coalition in range(1, everyone):
        members = [k for k in range(players) if coalition >> k & 1]
        weight = Fraction(players - 1, comb(players, len(members)) * len(members) * (players - len(members)))
        for i in members:
            for j in members:
                rows[i][j] += weight
            rows[i][size + coalition] += weight
            rows[i][size] -= weight
    for k in range(players):
        rows[k][players] = rows[players][k] = Fraction(1)
    rows[players][size + everyone], rows[players][size] = Fraction(1), Fraction(-1)
    for k in range(size):
        pivot = next(r for r in range(k, size) if rows[r][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for r in range(size):
            if r != k and rows[r][k]:
                rows[r] = [x - rows[r][k] * y for x, y in zip(rows[r], rows[k], strict=True)]
    return [[int(x * factorial(players)) for x in row[size:]] for row in rows[:players]]


def audit(counts: DataFrame, names: str) -> DataFrame:
    """The effect of each filter at each step of every order of the filters.

    ``counts`` has ``part``, ``failed`` (bit k is set where the k-th filter
    fails) and the long columns ``n``, ``good`` and ``toxic``: rows of that
    kind, and those of them labelled good or toxic. ``names`` has one letter per
    filter. Returns one row per part, order and step: see ``text_filter_audit``.
    """
    coalitions = range(1 << len(names))
    hit = lambda coalition: F.col("failed").bitwiseAND(F.lit(coalition)) != 0
    removals = lambda value: F.array(*[F.sum(F.when(hit(s), F.col(value)).otherwise(0)) for s in coalitions])
    parts = counts.groupBy("part").agg(F.sum("n").alias("total"), *[removals(value).alias(f"by_{value}") for value in ("n", "good", "toxic")])

    def share(weights: list[int]) -> Column:
        return sum((F.lit(w) * F.get("by_n", F.lit(s)) for s, w in enumerate(weights) if w), F.lit(0))

    shares = F.array(*[share(weights) for weights in shapley_weights(len(names))])
    steps = []
    for order in permutations(range(len(names))):
        sets = [sum(1 << k for k in order[:step]) for step in range(len(names) + 1)]
        rows = [F.struct(*map(F.lit, (step + 1, k, sets[step], sets[step + 1]))) for step, k in enumerate(order)]
        steps.append(F.struct(F.lit("".join(names[k] for k in order)).alias("filter_order"), F.array(*rows).alias("steps")))
    orders = parts.withColumn("shares", shares).select("*", F.inline(F.array(*steps)))
    rows = orders.select("*", F.inline("steps").alias("step", "own", "before", "after"))

    at = lambda value, coalition: F.get(f"by_{value}", coalition)
    gained = lambda value: at(value, F.col("after")) - at(value, F.col("before"))
    own, everyone = F.expr("shiftleft(1, own)"), F.lit(len(coalitions) - 1)
    return rows.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - at("n", F.col("after"))).alias("kept"),
        gained("n").alias("removed"),
        (at("n", own) - gained("n")).alias("redundant"),
        (at("n", everyone) - at("n", everyone - own)).alias("unique_fails"),
        gained("good").alias("good_lost"),
        gained("toxic").alias("toxic_lost"),
        F.get("shares", F.col("own")).alias("shapley"),
    )


def text_failures(text: str, words: str) -> list[Column]:
    """Failure conditions of a whole text: few words, repetitive words, many capitals, markup characters."""
    return [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        F.col(text).rlike(r"[#$%&*|]"),
    ]


def text_filter_audit(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Audit five filters on whole texts, for each value of the column ``part``.

    ``A`` fails texts under 200 words, ``B`` those of which less than half the
    words are distinct, ``C`` those with over 2% capitals, ``D`` those with one
    of ``#$%&*|``, and ``E`` those equal to the text of a smaller ``doc_id``
    anywhere in the table. ``labels`` (``doc_id``, ``quality``, ``toxic``) marks
    good and toxic documents.

    Returns for each part, ``filter_order`` (120) and ``step`` (1 to 5): ``kept``
    after the step, ``removed`` by it, ``redundant`` (failing its filter, but
    removed earlier), ``unique_fails`` (failing no other filter), ``good_lost``,
    ``toxic_lost``, and ``shapley``, the filter's removals summed over all
    orders. Null texts and parts count as empty. Of rows that repeat an id with
    the same text, one counts as the first; a null id counts as the smallest. A
    document labelled twice has what any of its labels says.
    """
    flag = lambda column: F.coalesce(F.max(F.col(column) == 1), F.lit(False))
    marks = labels.groupBy("doc_id").agg(flag("quality").alias("good"), flag("toxic").alias("toxic"))
    fails = text_failures("_text", "_words")
    failed = sum((F.when(fail, 1 << k).otherwise(0) for k, fail in enumerate(fails)), F.lit(0))
    judged = (
        docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("_text"))
        .withColumn("_words", F.array_remove(F.split("_text", _SPACE), ""))
        .select("doc_id", "part", F.unhex(F.sha2("_text", 256)).alias("digest"), failed.alias("failed"))
        .join(marks, "doc_id", "left")
    )
    kind = ["part", "failed", "good", "toxic"]
    judged = stored(judged.select("doc_id", "digest", "part", "failed", *[F.coalesce(c, F.lit(False)).alias(c) for c in kind[2:]]), "judged_texts")

    # All rows are counted as copies first; then the first of each text is moved to those that are none.
    copy = 1 << len(fails)
    everything = judged.groupBy(*kind).agg(F.count("*").alias("n"))
    firsts = judged.groupBy("digest").agg(F.min(F.struct("doc_id", *kind)).alias("first")).groupBy(*[F.col(f"first.{c}").alias(c) for c in kind]).agg(F.count("*").alias("n"))
    as_copies = F.col("failed") + copy
    counts = (
        everything.withColumn("failed", as_copies)
        .unionByName(firsts.withColumns({"failed": as_copies, "n": -F.col("n")}))
        .unionByName(firsts)
        .select("part", "failed", "n", *[F.when(F.col(c), F.col("n")).otherwise(0).alias(c) for c in kind[2:]])
    )
    return audit(counts, "ABCDE")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filter audit of all documents, for each source."""
    return text_filter_audit(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
