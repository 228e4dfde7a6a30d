"""Monthly backtests against one model fitted per month in plain Python."""

import math
import random
from collections import Counter

import pytest

from tagflow.plans.backtest import backtest

SCHEMA = "month string, label double, a string, b string"


def expected(rows, month):
    train, test = [r for r in rows if r[0] < month], [r for r in rows if r[0] == month]
    kept = []
    for slot in (2, 3):
        counts = Counter(r[slot] for r in train if r[slot])
        ranked = sorted(sorted(counts, reverse=True), key=counts.get)
        kept += [(slot, tag) for tag in ranked[1:]]
    classes = sorted({r[1] for r in train})
    score = {}
    for c in classes:
        own = [r for r in train if r[1] == c]
        sums = {k: sum(r[k[0]] == k[1] for r in own) for k in kept}
        theta = {k: math.log((n + 1) / (sum(sums.values()) + len(kept))) for k, n in sums.items()}
        score[c] = math.log((len(own) + 1) / (len(train) + len(classes))), theta

    def chance(r):
        likely = {c: math.exp(pi + sum(theta.get((s, r[s]), 0) for s in (2, 3))) for c, (pi, theta) in score.items()}
        return round(likely.get(1.0, 0) / sum(likely.values()), 9)

    chances = [(chance(r), r[1]) for r in test]
    failed, paid = ([x for x, label in chances if label == c] for c in (0.0, 1.0))
    wins = [(x < y) + (x == y) / 2 for x in failed for y in paid]
    right = sum((x >= 0.5) == (label == 1) for x, label in chances)
    auc = sum(wins) / len(wins) if wins else None
    return len(train), len(test), len(failed), sum(x < 0.5 for x, _ in chances), right / len(test), auc


@pytest.mark.parametrize("first_labels", [(0.0, 1.0), (1.0,), (0.0,)])
def test_each_month_equals_a_model_of_its_own(spark, first_labels):
    rng = random.Random(8)
    rows = []
    for month in ("201601", "201602", "201603", "201605"):
        for _ in range(60):
            a, b = rng.choice(["t1", "t2", "t3", "t4", None]), rng.choice(["u1", "u2", "", f"new {month}"])
            label = float(rng.random() < (0.8 if a in ("t1", "t2") else 0.3))
            rows.append((month, rng.choice(first_labels) if month == "201601" else label, a, b))
    rows += [("201606", 1.0, "t1", "u1")] * 2  # no failure, so no pairs
    found = {r.month: tuple(r)[1:] for r in backtest(spark.createDataFrame(rows, SCHEMA), ["a", "b"]).collect()}
    assert sorted(found) == ["201602", "201603", "201605", "201606"]
    for month, values in found.items():
        assert values == pytest.approx(expected(rows, month)), month
    past = [r for r in rows if r[0] < "201605"]
    assert {r.month: tuple(r)[1:] for r in backtest(spark.createDataFrame(past, SCHEMA), ["a", "b"]).collect()} == {m: found[m] for m in ("201602", "201603")}


def test_one_month_or_none_gives_no_rows(spark):
    rows = spark.createDataFrame([("201601", 1.0, "t1", "u1")], SCHEMA)
    assert backtest(rows, ["a", "b"]).count() == backtest(rows.filter("false"), ["a", "b"]).count() == 0
