"""Text operators against brute force on small tables. All texts are made up for the test."""

import random

import numpy as np
import pytest

from tillroll.llm import decontamination, mixing, passages, quality, sharding, simhash, vectors

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(300)]
    shared = " ".join(rng.choices(words, k=40))
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 200))) for _ in range(40)]
    texts += [t + " end" for t in texts[:5]] + texts[:3] + [f"{t} {shared} {t}" for t in texts[5:9]]
    texts += [None, "", " \t ", "x " * 60, "été " * 30]
    rows = [(k, t, "en", [None, "a", "b"][k % 3], len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(text):
    return (text or "").encode().split()


def test_shards_are_gapless_and_grow_only_into_the_new_one(docs):
    rows = sharding.assign_shards(docs, "doc_id", 5).collect()
    assert all(r["grown_shard"] in (r["shard"], 5) for r in rows)
    for shard in range(5):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(docs.limit(0), "doc_id", 5).count() == 0


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(r["size"] == len(words(r["text"])) and r["copies"] <= 2 for r in rows)
    for source in (None, "a", "b"):
        own = [r for r in rows if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 0.05 * own[0]["target"]
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_repeated_passages_match_a_scan_in_order(docs):
    seen, want = set(), {}
    for row in docs.orderBy("doc_id").collect():
        own = words(row["text"])
        keep = [True] * len(own)
        for k in range(len(own) - 19):
            window = tuple(own[k : k + 20])
            if window in seen:
                keep[k : k + 20] = [False] * 20
            seen.add(window)
        want[row["doc_id"]] = b" ".join(w for w, k in zip(own, keep) if k).decode()
    assert {r["doc_id"]: r["kept"] for r in passages.remove_repeated_passages(docs).collect()} == want


def test_near_duplicates_match_all_pairs(docs):
    prints = {r["doc_id"]: simhash.fingerprint_of(r["text"]) for r in docs.collect()}
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    found = docs.select("doc_id", simhash.fingerprint(docs["text"]).alias("fingerprint"))
    assert {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(found).collect()} == group
    assert {r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect()} == set(group.values())


def test_every_close_pair_shares_a_covering_mask():
    masks = simhash.covering_masks(2)
    for a in range(64):
        for b in range(64):
            assert any(not m & (1 << a | 1 << b) for m in masks)


def test_links_of_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(6, 32))
    rows = [(k, [float(x) for x in base[k % 6] + rng.normal(size=32) * 0.05], k % 2) for k in range(60)]
    rows += [(60, rows[0][1], 0), (61, None, 0), (62, [0.0] * 32, 0), (63, [float("nan")] * 32, 1), (64, rows[0][1], None)]
    found = {r["vec_id"]: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(found) == 65 and found[0]["n_links"] == 10 and found[60]["component_id"] == 0
    assert all(found[k]["n_links"] == 0 and found[k]["component_id"] == k for k in (61, 62, 63, 64))


def test_benchmark_items_are_found_whole(spark, docs):
    rows = [r for r in docs.collect() if len(words(r["text"])) > 60][:5]
    items = spark.createDataFrame([(r["doc_id"], " ".join(r["text"].split()[20:45]).upper()) for r in rows] + [(99, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminations(docs, items).collect()}
    assert {(r["doc_id"], r["doc_id"]) for r in rows} <= found
    left = {r["doc_id"] for r in decontamination.drop_contaminated(docs, items).collect()}
    assert left == {r["doc_id"] for r in docs.collect()} - {doc for doc, _ in found}


def test_quality_learns_a_plain_rule(spark):
    rng = random.Random(2)
    rows = [(k, " ".join(rng.choices(["good", "fine", "text"] if k % 2 else ["BAD!!", "JUNK##"], k=30)), "en", "a", 9) for k in range(80)]
    made = spark.createDataFrame(rows, SCHEMA)
    machine = quality.train_quality(made, made.selectExpr("doc_id", "int(doc_id % 2) as quality").where("doc_id < 60"))
    scores = {r[0]: r[1] for r in made.select("doc_id", quality.quality_score(made, machine)).collect()}
    assert all((scores[k] >= 0.7) == (k % 2 == 1) for k in range(60, 80))


def mixed(spark, sizes, seed, preference=None):
    """Each source's words taken over its target, and the rows of a mix of made-up documents."""
    rows = [(k, "w " * n, source) for k, (source, n) in enumerate(sizes)]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    found = mixing.mix_sources(made, preference=preference, seed=seed).collect()
    taken = {}
    for r in found:
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"] / r["target"]
    return taken, found


def test_one_long_document_does_not_spoil_the_mix(spark):
    sizes = [("a", 30_000), *[("a", 700)] * 100, *[("b", 500 + k) for k in range(60)], *[("c", 90)] * 400]
    for seed in range(10):
        taken, found = mixed(spark, sizes, seed)
        assert all(abs(part - 1) < 0.02 for part in taken.values()), taken
        assert max(r["copies"] for r in found) <= 2


def test_preferred_documents_are_taken_more_often(spark):
    from pyspark.sql import functions as F

    liked = F.when(F.col("doc_id") % 2 == 0, 1.5).otherwise(0.5)
    copies = [0, 0]
    for r in mixed(spark, [("a", 50)] * 600, 1, liked)[1]:
        copies[r["doc_id"] % 2] += r["copies"]
    assert copies[0] > 1.5 * copies[1]
