"""Rater error rates against a plain version, and on made-up marks with known rates."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from labelgate.operators.raters import rater_error_rates
from labelgate.sources.tables import read_table

MARKS = "request_id long, chunk_id string, rater string, grade int, marked_at timestamp_ntz"


def plain(marks, rounds):
    latest = {}
    for m in marks:
        if m["grade"] in (0, 1, 2):
            key = (m["request_id"], m["chunk_id"]), m["rater"]
            latest[key] = max(latest.get(key, (datetime.min, 0)), (m["marked_at"], m["grade"]))
    given = defaultdict(dict)
    for (pair, rater), (_, grade) in latest.items():
        given[pair][rater] = grade
    p = {pair: [list(g.values()).count(t) / len(g) for t in range(3)] for pair, g in given.items()}
    for _ in range(rounds):
        sums = defaultdict(float)
        for pair, grades in given.items():
            for rater, grade in grades.items():
                for t in range(3):
                    sums[rater, t, grade] += p[pair][t]
        raters = {r for r, _, _ in sums}
        n = {(r, t): sum(sums[r, t, g] for g in range(3)) for r in raters for t in range(3)}
        rate = {(r, t, g): sums[r, t, g] / n[r, t] if n[r, t] else 0 for r in raters for t in range(3) for g in range(3)}
        prior = [sum(x[t] for x in p.values()) / len(p) for t in range(3)]
        for pair, grades in given.items():
            weights = prior.copy()
            for t in range(3):
                for rater, grade in grades.items():
                    weights[t] *= rate[rater, t, grade]
            p[pair] = [w / sum(weights) for w in weights]
    return {key: (value, n[key[:2]]) for key, value in rate.items() if n[key[:2]] >= 0.001}, p


def test_equals_a_plain_version(spark, data_root):
    marks = read_table(spark, f"{data_root}/sf0.01", "relevance_marks")
    errors, grades = rater_error_rates(marks, 6)
    wanted, p = plain([r.asDict() for r in marks.collect()], 6)
    found = {(r["rater"], r["true_grade"], r["given_grade"]): (r["rate"], r["n_pairs"]) for r in errors.collect()}
    assert found.keys() == wanted.keys()
    for key, value in wanted.items():
        assert found[key] == pytest.approx(value, abs=2e-6)
    rows = grades.collect()
    assert len(rows) == len(p)
    for r in rows:
        assert r["probability"] == pytest.approx(max(p[r["request_id"], r["chunk_id"]]), abs=1e-6)


def test_recovers_known_error_rates(spark):
    rng = random.Random(3)
    rates = {"careful": 0.95, "fair": 0.8, "hasty": 0.6, "sound": 0.9}  # made-up raters, each right this often
    rows, truth = [], {}
    for pair in range(3000):
        truth[pair] = true = rng.randrange(3)
        for rater, right in rates.items():
            grade = true if rng.random() < right else rng.choice([g for g in range(3) if g != true])
            rows.append((pair, "c", rater, grade, datetime(2024, 1, 1)))
            if rng.random() < 0.1:  # an earlier mark that no longer counts
                rows.append((pair, "c", rater, (grade + 1) % 3, datetime(2024, 1, 1) - timedelta(hours=1)))
    errors, grades = rater_error_rates(spark.createDataFrame(rows, MARKS), 8)
    for r in errors.where("true_grade = given_grade").collect():
        assert abs(r["rate"] - rates[r["rater"]]) < 0.06
    assert sum(truth[r["request_id"]] == r["grade"] for r in grades.collect()) > 0.93 * 3000


def test_no_marks_give_no_rates(spark):
    rows = [(1, "a", "r", None, datetime(2024, 1, 1)), (1, "a", "r", 7, datetime(2024, 1, 1))]
    errors, grades = rater_error_rates(spark.createDataFrame(rows, MARKS), 1)
    assert errors.isEmpty() and grades.isEmpty()
