"""Similar products against all pairs counted directly; the purchases are made up for the test."""

import random

from tillroll.operators.similar import similar_products


def test_pairs_against_brute_force(spark):
    rng = random.Random(3)
    groups = [rng.sample(range(3000), 400) for _ in range(6)]
    sets = {}
    for i in range(60):
        group = groups[i % 6]
        own = rng.sample(group, rng.choice([15, 200, 250, 300])) + rng.sample(range(3000), rng.choice([0, 20, 100]))
        sets[f"P{i:02}"] = {str(c) for c in own}
    rows = [(code, c) for code, who in sets.items() for c in who]
    rows += rows[:500] + [("P00", None), ("ONLY", None)]
    found = {
        (r["code_a"], r["code_b"]): r["jaccard"]
        for r in similar_products(spark.createDataFrame(rows, "StockCode string, CustomerID string")).collect()
    }
    exact = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a in sets for b in sets if a < b and min(len(sets[a]), len(sets[b])) >= 20
    }
    wanted = {pair for pair, j in exact.items() if j >= 0.25}
    assert len(wanted) > 50 and found.keys() <= wanted
    assert all(found[pair] == exact[pair] for pair in found)
    assert len(found) >= 0.97 * len(wanted)


def test_no_purchases(spark):
    assert similar_products(spark.createDataFrame([], "StockCode string, CustomerID string")).count() == 0
