"""WARC packages as exact round trips, and embedding links against all pairs."""

import base64
import hashlib
import io
import zipfile

import numpy as np
import pandas as pd
import pytest

from tableprism.llm import embeddings, warc


def test_pages_read_back(spark):
    rows = [(1, "http://a/ b\n", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "x" * 100_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    got = {int(r.record_id): r for r in warc.archive_pages(spark, pages).collect()}
    last = {h or "": i for i, _, h in rows}
    for i, _, html in rows:
        data = (html or "").encode()
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode() and got[i].payload_bytes == len(data)
        original = last[html or ""]
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if original == i else ("revisit", str(original)))
        assert original != i or bytes(got[i].payload) == data
    assert warc.archive_pages(spark, pages.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_zip_directories(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)  # a low limit makes small files use ZIP64 fields
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("a", b"0123456789abcdef")
        z.writestr(zipfile.ZipInfo("b/c"), b"second member, longer than ten")
        z.writestr("packed", b"z" * 99, zipfile.ZIP_DEFLATED)
        z.comment = b"PK comment"
    data = out.getvalue()
    members = warc.zip_members(io.BytesIO(data), len(data))
    assert {k: data[a:a + n] for k, (a, n) in members.items()} == {"a": b"0123456789abcdef", "b/c": b"second member, longer than ten"}
    with pytest.raises(ValueError):
        warc.zip_members(io.BytesIO(data[:20]), 20)


def test_embedding_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CHUNK", 20)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 40))
    rows = [(i, (centres[i % 12] + rng.standard_normal(40) * rng.choice([0.0, 0.1, 0.3])).tolist(), i % 2) for i in range(260)]
    odd = [None, [], [0.0] * 40, [None] + [1.0] * 39, [float("nan")] * 40, [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    got = {r.vec_id: r for r in embeddings.embedding_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    x = np.array([r[1] for r in rows[:260]])
    x /= np.linalg.norm(x, axis=1)[:, None]
    labels = np.array([r[2] for r in rows[:260]])
    near = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    reach = near.copy()
    for _ in range(9):
        reach = reach @ reach
    for i in range(260):
        assert (got[i].n_links, got[i].component_id) == (near[i].sum() - 1, np.flatnonzero(reach[i])[0])
    assert all((r.n_links, r.kept) == (0, True) for i, r in got.items() if i >= 1000) and len(got) == len(rows)


def test_few_pairs_reach_the_cosine():
    rng = np.random.default_rng(3)
    x = np.repeat(rng.standard_normal((100, 64)), 6, axis=0) + 0.1 * rng.standard_normal((600, 64))
    turn = embeddings.fit_rotations(pd.DataFrame({"label": "a", "embedding": list(x)}))[64]
    assert np.allclose(turn @ turn.T, np.eye(64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    found = [embeddings.candidates(x @ turn, x @ turn, block, 2 - 2 * 0.93) for block in range(4)]
    compared = np.sum(found, axis=0)
    assert compared.max() == 1 and (compared[x @ x.T >= 0.93] == 1).all()
    assert compared.sum() < 0.02 * compared.size


def test_vectors_with_repeated_ids_and_more_columns(spark):
    rows = [(1, [1.0, 0.0], "a", 9), (1, [1.0, 0.0], "a", 9), (2, [1.0, 0.01], "a", 9), (3, [0.0, 1.0], "a", 9)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string, copies int")
    got = sorted(map(tuple, embeddings.embedding_components(vectors).collect()))
    assert got == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True)]
    assert embeddings.embedding_components(vectors.limit(0)).count() == 0
