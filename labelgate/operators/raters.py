"""What relevance marks are worth when raters disagree.

Expectation-maximisation after Dawid and Skene (1979): each rater has a rate of giving each
grade for each true grade, and each judged chunk a probability of each true grade.  The two
are estimated from each other in turns.

Chunks that the same raters gave the same grades always have the same probabilities.  They
are counted once as one pattern, so a round handles patterns, not marks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelgate.session import materialize

GRADES = (0, 1, 2)
ROUNDS = 50
LEAST_PAIRS = 0.001
KEPT = ["id", "n", "size", "rater", "grade"]


def current_marks(marks: DataFrame) -> DataFrame:
    """Each rater's latest grade of each (request_id, chunk_id); of several at one time the greatest."""
    latest = F.max(F.struct("marked_at", "grade"))["grade"]
    return marks.where(F.col("grade").isin(*GRADES)).groupBy("request_id", "chunk_id", "rater").agg(latest.alias("grade"))


def _each(name: str, value: Callable[[int], Column]) -> list[Column]:
    """One column per true grade."""
    return [value(t).alias(f"{name}{t}") for t in GRADES]


def _rates(marks: DataFrame) -> DataFrame:
    """Per rater, for each true grade: the rates of the given grades (an array), and how many pairs of it the rater marked (n)."""
    given = lambda t, g: F.sum(F.when(F.col("grade") == g, F.col("n") * F.col(f"p{t}")).otherwise(0.0))
    sums = marks.groupBy("rater").agg(*_each("sums", lambda t: F.array(*(given(t, g) for g in GRADES))))
    totals = sums.select("*", *_each("n", lambda t: sum(F.col(f"sums{t}")[g] for g in GRADES)))
    rates = _each("rates", lambda t: F.transform(f"sums{t}", lambda s: F.when(F.col(f"n{t}") > 0, s / F.col(f"n{t}")).otherwise(0.0)))
    return totals.select("rater", *rates, *(f"n{t}" for t in GRADES))


def _probabilities(marks: DataFrame, rates: DataFrame) -> DataFrame:
    """The marks with new probabilities of the true grades, from their raters' rates and the grades' shares."""
    log = lambda x: F.when(x > 0, F.ln(x)).otherwise(float("-inf"))
    pairs = F.col("n") / F.col("size")  # each pattern has one row per mark
    shares = marks.select(F.array(*(F.sum(pairs * F.col(f"p{t}")) / F.sum(pairs) for t in GRADES))).scalar()
    pattern = Window.partitionBy("id")
    joined = marks.drop(*(f"p{t}" for t in GRADES)).join(rates.drop(*(f"n{t}" for t in GRADES)), "rater")
    weighed = joined.select(*KEPT, *_each("log", lambda t: log(shares[t]) + F.sum(log(F.col(f"rates{t}")[F.col("grade")])).over(pattern)))
    top = F.greatest(*(f"log{t}" for t in GRADES))
    scaled = weighed.select(*KEPT, *_each("e", lambda t: F.exp(F.col(f"log{t}") - top)))
    return scaled.select(*KEPT, *_each("p", lambda t: F.col(f"e{t}") / sum(F.col(f"e{u}") for u in GRADES)))


def rater_error_rates(marks: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame]:
    """Error rates of all raters, and the most probable grade of every judged chunk.

    marks: request_id, chunk_id, rater, grade, marked_at.  The first result has rater,
    true_grade, given_grade, rate and n_pairs (the rater's expected number of pairs of that true
    grade); the second request_id, chunk_id, grade (of equally probable ones the smallest) and
    probability.
    """
    given = F.sort_array(F.collect_list(F.struct("rater", "grade")))
    judged = current_marks(marks).groupBy("request_id", "chunk_id").agg(given.alias("pattern"))
    judged = materialize(judged.withColumn("id", F.sha2(F.to_json("pattern"), 256)), "judged-pairs")
    patterns = judged.groupBy("id").agg(F.count("*").alias("n"), F.first("pattern").alias("pattern"), F.first(F.size("pattern")).alias("size"))
    votes = _each("p", lambda t: F.size(F.filter("pattern", lambda m: m["grade"] == t)) / F.col("size"))
    state = materialize(patterns.select("id", "n", "size", F.inline("pattern"), *votes).select(*KEPT, *(f"p{t}" for t in GRADES)), "patterns")
    for _ in range(rounds):
        rates = _rates(state)
        state = materialize(_probabilities(state, rates), "patterns")

    row = lambda t, g: F.struct(F.lit(t).alias("true_grade"), F.lit(g).alias("given_grade"), F.col(f"rates{t}")[g].alias("rate"), F.col(f"n{t}").alias("n_pairs"))
    table = rates.select("rater", F.inline(F.array(*(row(t, g) for t in GRADES for g in GRADES))))
    errors = table.where(F.col("n_pairs") >= LEAST_PAIRS).withColumns({c: F.round(c, 6) for c in ("rate", "n_pairs")})
    best = F.array_max(F.array(*(F.struct(F.col(f"p{t}").alias("p"), F.lit(-t).alias("minus")) for t in GRADES)))
    found = state.select("id", best.alias("best")).distinct()
    grades = judged.join(found, "id").select("request_id", "chunk_id", (-F.col("best.minus")).alias("grade"), F.col("best.p").alias("probability"))
    return errors, grades
