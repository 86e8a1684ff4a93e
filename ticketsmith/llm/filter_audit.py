"""How text filters interact: who removes what in every order, and each filter's fair share.

A document is reduced to the set of filters that it fails.  From the counts of
these sets follows, for each of the 32 coalitions of five filters, how many
documents the coalition removes; a step of an order is the difference between
two coalitions.  The fair share of a filter is its Shapley value.  It is the
solution of a least-squares problem over all coalitions, weighted by the
Shapley kernel, under the constraint that the shares add up to what all
filters remove.  The normal equations are solved in rational numbers, so the
shares are exact.
"""

from __future__ import annotations

import hashlib
import json
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import annotate, write_stage

FILTERS = "ABCDE"
"""Too short, few distinct words, many capitals, a symbol, a repeated text."""
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
_CAPITALS = bytes(range(65, 91))
_SYMBOLS = b"#$%&*|"
_REPEATED = 16


def text_failures(text: str | None) -> int:
    """The filters A to D that a text fails, as bits 1, 2, 4 and 8; null counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    return ((len(words) < MIN_WORDS)
            + 2 * (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words))
            + 4 * (100 * (len(data) - len(data.translate(None, _CAPITALS))) > MAX_CAPITAL_PERCENT * len(text or ""))
            + 8 * (len(data.translate(None, _SYMBOLS)) < len(data)))


def _solve(matrix: list[list[Fraction]], sides: list[list[Fraction]]) -> list[list[Fraction]]:
    """Solve ``matrix @ x = sides`` by elimination in rational numbers, for several right sides."""
    rows = [left + right for left, right in zip(matrix, sides)]
    for i in range(len(rows)):
        pivot = next(r for r in range(i, len(rows)) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(len(rows)):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[len(matrix):] for row in rows]


def share_weights(players: int = len(FILTERS)) -> list[list[Fraction]]:
    """For each player, the weight of every coalition's value in the player's Shapley value.

    The shares depend linearly on the coalitions' values, so the constrained
    normal equations are solved once, for a value of one in each coalition.
    """
    full = 2 ** players - 1
    inside = lambda coalition, player: coalition >> player & 1
    weight = {s: Fraction(players - 1, comb(players, s.bit_count()) * s.bit_count() * (players - s.bit_count()))
              for s in range(1, full)}
    normal = [[sum((w for s, w in weight.items() if inside(s, i) and inside(s, j)), Fraction(0)) for j in range(players)]
              + [Fraction(1)] for i in range(players)] + [[Fraction(1)] * players + [Fraction(0)]]
    sides = [[weight.get(s, Fraction(0)) * inside(s, i) for s in range(full + 1)] for i in range(players)]
    sides.append([Fraction(s == full) for s in range(full + 1)])
    return _solve(normal, sides)[:players]


def _failures(docs: DataFrame, labels: DataFrame, part_col: str) -> DataFrame:
    """Per document: part, failed filters as bits, and whether it is labelled good or toxic."""
    def make():
        def compute(texts: list) -> dict:
            digest = lambda t: hashlib.blake2b((t or "").encode("utf-8", "surrogatepass"), digest_size=16).digest()
            return {"failed": list(map(text_failures, texts)), "digest": list(map(digest, texts))}
        return compute
    source = docs.select("doc_id", F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), "text")
    fields = [T.StructField("failed", T.IntegerType()), T.StructField("digest", T.BinaryType())]
    rows = write_stage(annotate(source, "text", make, fields, ["doc_id", "part"]), "filter-failures")
    # Joined by document, not by text: a text that many documents share stays spread.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.bool_or(F.col(c) == 1), F.lit(False)).alias(name)
                                           for c, name in (("quality", "good"), ("toxic", "toxic"))])
    repeated = F.col("doc_id").isNotNull() & F.col("first").isNull()
    no = F.lit(False)
    return (rows.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
            .select("part", (F.col("failed") + F.when(repeated, _REPEATED).otherwise(0)).alias("failed"),
                    F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic")))


def _steps() -> Column:
    """Every step of every order: the filter, and the coalitions before and after it."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for number, player in enumerate(order, 1):
            after = before | 1 << player
            steps.append({"filter_order": "".join(FILTERS[i] for i in order), "step": number, "player": player,
                          "before": before, "after": after})
            before = after
    fields = "filter_order string, step int, player int, before int, after int"
    return F.from_json(F.lit(json.dumps(steps)), f"array<struct<{fields}>>")


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "source") -> DataFrame:
    """Per part of the corpus, order of the five filters and step: what the step keeps and removes.

    ``docs`` has ``doc_id``, ``text`` and the part's column, ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``; other columns are ignored.  A null
    part counts as the empty string, a null text as an empty one.  A text is
    repeated if a smaller id has the same one anywhere; rows that share an id
    don't repeat each other, and rows without an id repeat nothing.  An id
    with several labels is good, or toxic, if one of them says so.  Without
    documents there are no rows.

    Columns: part, filter_order, step, kept, removed, redundant (failing the
    step's filter but removed before), unique_fails (failing this filter only),
    good_lost, toxic_lost, and shapley, the filter's share times the number of orders.
    """
    coalitions = range(2 ** len(FILTERS))
    counts = _failures(docs, labels, part_col).groupBy("part", "failed").agg(
        F.count("*").alias("all"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    removed = lambda measure: F.expr("array({})".format(", ".join(
        f"sum(if(failed & {coalition} != 0, `{measure}`, 0))" for coalition in coalitions)))
    parts = counts.groupBy("part").agg(F.sum("all").alias("total"), *[removed(m).alias(m) for m in ("all", "good", "toxic")])
    orders, everything = factorial(len(FILTERS)), len(coalitions) - 1
    shares = F.expr("array({})".format(", ".join(
        " + ".join(f"`all`[{coalition}] * {int(w * orders)}" for coalition, w in enumerate(weights) if w)
        for weights in share_weights())))
    taken = lambda measure: F.col(measure)[F.col("after")] - F.col(measure)[F.col("before")]
    alone = F.col("after") - F.col("before")
    steps = parts.withColumn("shares", shares).select("*", F.explode(_steps()).alias("at")).select("*", "at.*")
    columns = {
        "kept": F.col("total") - F.col("all")[F.col("after")],
        "removed": taken("all"),
        "redundant": F.col("all")[alone] - taken("all"),
        "unique_fails": F.col("all")[everything] - F.col("all")[F.lit(everything) - alone],
        "good_lost": taken("good"),
        "toxic_lost": taken("toxic"),
        "shapley": F.col("shares")[F.col("player")],
    }
    return steps.select("part", "filter_order", "step", *[c.cast("long").alias(n) for n, c in columns.items()])


def filter_interactions(spark, tables_dir: str) -> DataFrame:
    """The audit of the documents table by source."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return audit_filters(read("documents"), read("labels"))
