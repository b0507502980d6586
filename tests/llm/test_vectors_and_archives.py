"""Vector operators and web archives against brute force, on small made-up rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigilake.llm import hilbert_search, near_vectors, warc
from vigilake.llm.components import components


@pytest.fixture(scope="module")
def vectors():
    r = np.random.default_rng(2)
    rows = r.standard_normal((3000, 16))
    rows[1000:1400] = rows[0] + 0.05 * r.standard_normal((400, 16))  # one large group of near copies
    rows[2000:2010] = rows[7]
    return rows


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), i % 2, "x") for i, v in enumerate(vectors)]
    rows += [(9000, None, 0, ""), (9001, [0.0] * 16, 0, ""), (9002, [float("nan")] * 16, 0, ""), (9003, [1.0, None], 0, ""), (9004, vectors[0].tolist(), None, "")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, id string")


@pytest.mark.parametrize("block", [1024, 50])
def test_near_duplicates_equal_brute_force(table, vectors, block, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", block)  # the smaller one splits the group of near copies
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(len(unit))
    near = (unit @ unit.T >= 0.93) & (ids[:, None] % 2 == ids % 2) & (ids[:, None] != ids)
    least = ids.copy()
    for _ in range(20):
        least = np.minimum(least, np.where(near, least, 1 << 40).min(1))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_duplicates(table).collect()}
    assert {i: found[i] for i in range(len(unit))} == {i: (int(near[i].sum()), int(least[i]), bool(least[i] == i)) for i in range(len(unit))}
    assert all(found[i] == (0, i, True) for i in range(9000, 9005))


def pairs_at(cosine, n, width):
    x, y = np.random.default_rng(4).standard_normal((2, n, width))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(1, keepdims=True) * x
    return x, cosine * x + (1 - cosine ** 2) ** 0.5 * y / np.linalg.norm(y, axis=1, keepdims=True)


@pytest.mark.parametrize("axes", [3, 4, 5])
def test_pairs_meet_however_many_axes_a_bucket_has(axes):
    tables = near_vectors.tables_needed(64, axes, 0.93)
    x, y = (near_vectors.buckets(rows, tables, axes).reshape(2000, tables, -1) for rows in pairs_at(0.93, 2000, 64))
    assert (~(x[..., None] == y[:, :, None]).any((1, 2, 3))).sum() <= 3


def test_links_of_less_similar_pairs_are_found(spark):
    rows = np.concatenate(pairs_at(0.801, 300, 32))
    table = spark.createDataFrame([(i, v.tolist(), i % 300) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    assert near_vectors.near_duplicates(table, 0.8).where("n_links = 0").count() <= 2


def test_nearest_vectors_reach_nine_tenths_of_brute_force(table, vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = hilbert_search.nearest(table.where("vec_id < 9000"), F.col("vec_id") % 50 == 0).collect()
    hits = 0
    for q in range(0, len(unit), 50):
        cosine = unit @ unit[q]
        cosine[q] = -9
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q)
        assert [o[0] for o in own] == [1, 2, 3, 4, 5] and [o[1:] for o in own] == sorted((o[1:] for o in own), key=lambda x: (-x[1], x[0]))
        assert all(abs(cosine[i] - s) < 1e-12 for _, i, s in own)
        hits += sum(s >= np.sort(cosine)[-5] - 1e-12 for *_, s in own)
    assert hits >= 0.9 * 5 * len(range(0, len(unit), 50))


def test_clustered_vectors_meet_few_others(spark):
    r = np.random.default_rng(3)
    rows = np.repeat(r.standard_normal((400, 16)), 40, 0) + 0.05 * r.standard_normal((16000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    index = hilbert_search.build_index(table, F.col("vec_id") % 50 == 0)
    assert index.met < 0.1 and index.recall >= 0.9
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    found = {(f.query_id, f.vec_id) for f in hilbert_search.search(index).collect()}
    cosine = unit[::50] @ unit.T
    cosine[np.arange(len(cosine)), np.arange(0, len(unit), 50)] = -9
    true = {(50 * i, j) for i, near in enumerate(np.argsort(-cosine, 1)[:, :5].tolist()) for j in near}
    assert len(found & true) >= 0.9 * len(true)


def test_small_and_empty_vector_tables(table):
    few = table.where("vec_id in (0, 1, 2, 9000, 9001)")
    assert hilbert_search.nearest(few, F.col("vec_id") == 0).count() == 2
    assert hilbert_search.nearest(few.limit(0), F.col("vec_id") == 0).count() == 0
    assert near_vectors.near_duplicates(few.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 140)}, 201: 200}


def test_archives_read_back_as_captures(spark):
    long = "é<p>\r\n\r\n" * 40
    pages = {1: long, 2: long, 3: "short", 4: "short", 5: None, 6: "", 7: long + "!"}
    rows = spark.createDataFrame([(k, f"http://a.example/{k} x" if k != 7 else None, h, "") for k, h in pages.items()], "page_id long, url string, html string, payload string")
    found = warc.captures(warc.read_records(warc.write_archives(rows.repartition(3)))).collect()
    assert len(found) == len(pages)
    for r in found:
        assert r.request.concurrent_to == r.metadata.concurrent_to == r.response.id
        key = int(r.response.id.split(":")[2])
        data = (pages[key] or "").encode()
        assert r.response.payload_digest == "sha256:" + hashlib.sha256(data).hexdigest()
        if key == 2:
            assert (r.response.type, r.response.refers_to, bytes(r.response.payload)) == ("revisit", "urn:capture:1:response", b"")
        else:
            assert (r.response.type, bytes(r.response.payload)) == ("response", data)
    assert warc.captures(warc.read_records(warc.write_archives(rows.limit(0)))).count() == 0


def test_archives_hold_every_payload_of_a_repeated_key(spark):
    first, other = "<p>first</p>" * 20, "<p>other</p>" * 20
    rows = spark.createDataFrame([(1, "", first), (2, "", first), (2, "", other)], "page_id long, url string, html string")
    records = warc.read_records(warc.write_archives(rows)).where("type in ('response', 'revisit')").collect()
    assert sorted((r.type, bytes(r.payload).decode()) for r in records) == [("response", first), ("response", other), ("revisit", "")]
