"""Frequent itemsets: supports agree with direct basket counts, and subsets are closed."""

from pyspark.sql import functions as F

from tillroll.operators import baskets
from tillroll.plans import history_jobs


def test_itemsets_against_counts(spark, sf001):
    hist = history_jobs.history(spark, sf001)
    sets = baskets.frequent_itemsets(hist, 0.02).collect()
    assert sets
    found = {tuple(r["items"]): r["freq"] for r in sets}
    bsk = [set(r["items"]) for r in baskets.baskets(hist).collect()]
    n = len(bsk)
    for items, freq in found.items():
        assert freq == sum(1 for b in bsk if set(items) <= b)
        assert freq >= 0.02 * n
        for i in range(len(items)):
            sub = items[:i] + items[i + 1:]
            if sub:
                assert sub in found
    singles = {}
    for b in bsk:
        for c in b:
            singles[c] = singles.get(c, 0) + 1
    assert {k for k, v in singles.items() if v >= 0.02 * n} == {i[0] for i in found if len(i) == 1}


def test_rules_lift(spark, sf001):
    hist = history_jobs.history(spark, sf001)
    rules = baskets.association_rules(hist, 0.02, 0.2)
    sets = baskets.frequent_itemsets(hist, 0.02)
    single = sets.where("size = 1").select(F.col("items")[0].alias("consequent"), F.col("support").alias("s1"))
    bad = rules.join(single, "consequent").where(F.abs(F.col("lift") - F.col("confidence") / F.col("s1")) > 1e-9)
    assert bad.count() == 0
    assert rules.where("confidence < 0.2").count() == 0


def _sales(spark, made_up: dict[str, int]):
    """Made-up history: so many invoices hold exactly the codes of each key."""
    rows = [(f"{codes}-{i}", code) for codes, n in made_up.items() for i in range(n) for code in codes.split()]
    return spark.createDataFrame(rows, "InvoiceNo string, StockCode string")


def test_only_codes_with_a_partner_are_mined(spark):
    lines = _sales(spark, {"A B": 4, "A B C": 2, "C": 4, "D": 5, "D E": 1, "F": 4})
    model, singles, n = baskets._model(lines, 0.2, 0.0)
    assert n == 20
    assert {r["code"]: r["freq"] for r in singles.collect()} == {"A": 6, "B": 6, "C": 6, "D": 6, "F": 4}
    assert {frozenset(r["items"]) for r in model.freqItemsets.collect()} == {frozenset("A"), frozenset("B"), frozenset("AB")}
    sets = {tuple(r["items"]): (r["size"], r["freq"], r["support"]) for r in baskets.frequent_itemsets(lines, 0.2).collect()}
    assert sets == {(c,): (1, 6, 0.3) for c in "ABCD"} | {("F",): (1, 4, 0.2), ("A", "B"): (2, 6, 0.3)}


def test_rules_rest_on_all_baskets(spark):
    lines = _sales(spark, {"A B": 4, "A": 4, "C": 12})
    rules = {(*r["antecedent"], r["consequent"]): r for r in baskets.association_rules(lines, 0.2, 0.2).collect()}
    assert set(rules) == {("A", "B"), ("B", "A")}
    assert (rules["A", "B"]["confidence"], rules["A", "B"]["lift"], rules["A", "B"]["support"]) == (0.5, 2.5, 0.2)


def test_no_pair_is_frequent(spark):
    sets = baskets.frequent_itemsets(_sales(spark, {"A": 3, "B": 3}), 0.4).collect()
    assert sorted(r["items"] for r in sets) == [["A"], ["B"]]
    assert baskets.association_rules(_sales(spark, {"A": 3, "B": 3}), 0.4).isEmpty()
