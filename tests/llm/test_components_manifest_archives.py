"""Whitening, Merkle manifests and WARC archives against brute force. All rows are made up for the test."""

import gzip
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import merkle, warc, whitening


def test_rotated_factor_gives_eigenvectors():
    rng = np.random.default_rng(7)
    for rows, size in ((90, 9), (5, 12), (1, 3)):
        data = rng.normal(size=(rows, size)) * np.arange(1, size + 1)
        scatter = data.T @ data
        factor = whitening.pivoted_cholesky(scatter)
        assert factor.shape[1] == min(rows, size) and np.allclose(factor @ factor.T, scatter)
        found = np.sort((whitening.rotated(factor) ** 2).sum(axis=0))[::-1]
        assert np.allclose(found, np.linalg.eigvalsh(scatter)[::-1][: len(found)], rtol=1e-12)


def test_whitened_embeddings_match_numpy(spark):
    rng = np.random.default_rng(8)
    data = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6))
    rows = [(k, data[k].tolist()) for k in range(200)]
    rows += [(200 + k, data[0].tolist()) for k in range(300)]  # copies carry no weight
    rows += [(600, None), (601, []), (602, [1.0] * 5 + [None]), (603, [float("nan")] * 6), (604, [1.0, 2.0])]
    found = whitening.whiten_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    x = np.floor(data * 256).astype(int)
    mean, n = x.mean(axis=0), len(x)
    variances, axes = np.linalg.eigh((x - mean).T @ (x - mean) / n)
    first = found[found.vec_id < 200].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = (x - mean) @ axes[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    assert np.allclose(np.abs(first), np.abs(want), atol=1e-9)
    assert found.set_index("vec_id").deviation[3].iloc[0] == ((n * x[3] - x.sum(axis=0)) ** 2).sum()
    assert set(found.vec_id) == set(range(500)) | {604} and found.identity_error.max() < 1e-9
    # A dimension with one vector has no variance.
    alone = found[found.vec_id == 604]
    assert len(alone) == 2 and alone.whitened.isna().all() and (alone.explained == 0).all()


def test_deviations_beyond_64_bits_are_null():
    huge = whitening.Whitening(10**9, [0, 0], np.eye(2), np.ones(2), 2.0)
    assert huge.deviations(np.array([[1, 2], [3 * 10**9, 0]])) == [5 * 10**18, None]


def test_whitening_of_no_vectors_is_empty(spark):
    empty = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert whitening.whiten_embeddings(empty).collect() == []


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def root_of(nodes: list[str], fanout: int) -> str:
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[k : k + fanout])) for k in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout,block", [(2, 4), (3, 3), (2, 4096)])
def test_every_row_is_proven_against_the_root(spark, fanout, block):
    sizes = {None: 1, "a": 75, "b": 4, "c": 5, "": 33, "é": 2}
    rows = [(k, group, "kept") for group, size in sizes.items() for k in range(size)]
    made = spark.createDataFrame(rows, "id long, lang string, root string").withColumn("a.b", F.lit(1))
    made = made.repartition(5).unionAll(made.where("id = 3 and lang = 'c'"))
    leaf = F.sha2(F.concat_ws("-", "lang", F.col("id").cast("string")), 256)
    found = merkle.merkle_manifest(made, leaf, "lang", "id", fanout, block)
    checked = found.select("*", merkle.fold(F.col("leaf"), F.col("proof")).alias("end"), merkle.fold(F.lit("x"), F.col("proof")).alias("bad"))
    own = checked.collect()
    leaves = {g: [sha(f"{g}-{k}" if g is not None else f"{k}") for k in sorted([*range(n), *[3] * (g == "c")])] for g, n in sizes.items()}
    subroots = {g: root_of(nodes, fanout) for g, nodes in leaves.items()}
    ordered = [subroots[g] for g in sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))]
    assert len(own) == len(rows) + 1
    assert all(r["subroot"] == subroots[r["lang"]] and r["root"] == r["end"] == root_of(ordered, fanout) != r["bad"] for r in own)


def test_manifest_of_no_rows_is_empty(spark):
    none = spark.createDataFrame([], "id long, lang string")
    assert merkle.merkle_manifest(none, F.lit("x"), "lang", "id").collect() == []


PAGES = [
    (1, "http://a.example/x y", "<p>one</p>"),
    (2, None, "<p>one</p>"),
    (3, "", None),
    (4, "http://a.example/4", ""),
    (5, "http://a.example/5", "a page on\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\narchives"),
    (6, "http://b.example/é", "été " * 9000),
]


def test_archives_give_every_page_back(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("digest", F.lit("extra"))
    warc.write_archives(pages, str(tmp_path / "all"), archive_bytes=10_000)
    found = {r["fields"]["warc-record-id"]: r for r in warc.read_archives(spark, str(tmp_path / "all")).collect()}
    assert len(found) == 6 and not any(r["problem"] for r in found.values())
    for page_id, _, html in PAGES:
        record = found[f"<urn:page:{page_id}>"]
        original = {1: 2, 3: 4}.get(page_id)
        assert record["payload_bytes"] == len((html or "").encode())
        assert record["fields"]["warc-type"] == ("revisit" if original else "response")
        assert record["fields"].get("warc-refers-to") == (f"<urn:page:{original}>" if original else None)
        if not original:
            assert bytes(record["block"]).partition(b"\r\n\r\n")[2].decode() == (html or "")
    warc.write_archives(pages, str(tmp_path / "long"), least_revisit_bytes=5)
    kinds = {r["fields"]["warc-record-id"]: r["fields"]["warc-type"] for r in warc.read_archives(spark, str(tmp_path / "long")).collect()}
    assert {k for k, kind in kinds.items() if kind == "revisit"} == {"<urn:page:1>"}
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).collect() == []


def made_record(name: str, body: bytes) -> bytes:
    return b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <%s>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (name.encode(), len(body), body)


def names(pieces) -> list[str]:
    return [p.problem or p.fields["warc-record-id"].strip("<>") for p in pieces]


@pytest.mark.parametrize("packed", [False, True])
def test_damaged_archives_are_salvaged(packed):
    """The damage is made for the test."""
    records = [made_record(n, n.encode() * 500) for n in "abcd"]
    if packed:
        records = [gzip.compress(r) for r in records]
    a, b, c, d = records
    assert names(warc.read_archive(a + b + c + d)) == ["a", "b", "c", "d"]
    cut = list(warc.read_archive(a + b[: len(b) // 2] + c + d))
    assert [names(cut)[k] for k in (0, 2, 3)] == ["a", "c", "d"]
    assert (cut[1].start, cut[1].end) == (len(a), len(a) + len(b) // 2) and cut[1].problem
    noise = list(warc.read_archive(b"junk" + a + b"\0" * 99 + b + c[:-20]))
    assert [p.problem is None for p in noise] == [False, True, False, True, False]
    assert noise[0].end == 4 and noise[2].end - noise[2].start == 99 and noise[4].end == len(a + b + c) + 83
    assert names(warc.read_archive(b"")) == [] and names(warc.read_archive(b"no archive")) == ["no record"]


def test_changed_content_is_quarantined(spark, tmp_path):
    pages = spark.createDataFrame([(k, None, f"page {k} " * 50) for k in range(5)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "own"))
    data = b"".join(f.read_bytes() for f in sorted((tmp_path / "own").glob("part-*")))
    pieces = list(warc.read_archive(data.replace(b"page 2 ", b"page X ", 1)))
    assert len(pieces) == 5 and [p.problem for p in pieces if p.problem] == ["digest does not fit"]
    assert sum(p.end - p.start for p in pieces) == len(data)
