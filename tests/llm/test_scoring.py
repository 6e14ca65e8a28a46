"""Resampling, whitening and SentencePiece ids against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm import jobs, radix, resampling, sentencepieces, whitening

DOCS = "doc_id long, text string, rank int, ids string, vector string"
WORDS = ["aa", "Bb", "cc", "dé", "e1", "ff", "中", "gg"]


def words(seed: int, count: int, known: list[str] = WORDS) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(known) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null, empty and very long texts, a missing id, a repeated row, columns that operators also add."""
    texts = {i: words(i, 5 + i, WORDS[i % 4 :]) for i in range(60)}
    texts |= {60: None, 61: "", 62: "  ", 63: words(63, 100_000), 64: "x" * 200_000, -5: words(7, 30), 1 << 60: words(7, 30), 65: " " * 100_000}
    rows = [(i, text, 1, "x", "y") for i, text in texts.items()]
    return spark.createDataFrame([*rows, rows[40], (None, words(40, 45), 1, "x", "y")], DOCS)


def test_radix_ranks_order_by_all_keys(spark):
    rng = random.Random(1)
    rows = [(rng.choice([-3, 0, 5, 1 << 40, -(1 << 63)]), rng.randint(-5000, 5000), i) for i in range(3000)] + [(7, 7, 7)] * 3
    ranked = radix.with_rank(spark.createDataFrame(rows, "a long, b int, c long").repartition(7), ["a", "b", "c"]).collect()
    assert [tuple(r[:3]) for r in sorted(ranked, key=lambda r: r.rank)] == sorted(rows)
    assert sorted(r.rank for r in ranked) == list(range(1, len(rows) + 1))
    same = spark.createDataFrame([(1, 1)] * 9, "a long, b long").repartition(4)
    assert sorted(r.rank for r in radix.with_rank(same, ["a"]).collect()) == list(range(1, 10))
    assert radix.with_rank(same.limit(0), ["a"]).count() == 0


def plain_ranks(docs: list, target: list, percent: int, least: int, buckets: int) -> dict:
    """``doc_id, n_features, weight, score, rank`` in plain Python; ``docs`` are ids and texts."""

    def places(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return [zlib.crc32(w.encode()) % buckets for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]

    s, t = ([0] * buckets for _ in range(2))
    for held, texts in ((s, [x for _, x in docs]), (t, target)):
        for text in texts:
            for b in places(text):
                held[b] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    rows = []
    for i, text in docs:
        found = places(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    fit = sorted((r for r in rows if r[1] >= least and r[0] is not None), key=lambda r: (-r[3], r[0]))
    for r in rows:
        place = next((k for k, x in enumerate(fit) if x is r), len(fit))
        r.append(place + 1 if place < len(fit) * percent // 100 else None)
    return sorted((tuple(r) for r in rows), key=str)


def test_resampling_equals_a_plain_version(spark, docs):
    target = spark.createDataFrame([("aa aa AA! dé",), (None,), ("中 zz",)], "text string")
    given_rows = [(r.doc_id, r.text) for r in docs.collect()]
    for percent, least, buckets in ((10, 20, 10000), (100, 0, 3), (50, 10, 7)):
        found = resampling.importance_ranks(docs, target, percent, least, buckets).collect()
        wanted = plain_ranks(given_rows, [r.text for r in target.collect()], percent, least, buckets)
        assert sorted((tuple(r) for r in found), key=str) == wanted
    assert resampling.importance_ranks(docs.limit(0), target).count() == 0
    assert resampling.importance_ranks(docs, target.limit(0)).count() == docs.count()


def vectors_df(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else int(x) for x in v], "x") for i, v in enumerate(rows)], "vec_id long, vector array<long>, whitened string")


def test_whitening_equals_a_plain_eigenvalue_decomposition(spark):
    rng = np.random.default_rng(2)
    plain = np.floor(rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) * np.logspace(0, 5, 12)).astype(np.int64) + 100_000
    plain[350:] = plain[7]  # equal vectors
    rows, model = whitening.whitened(vectors_df(spark, [*plain, None, [1] * 11, [None] * 12, []]).repartition(5), most=8)
    centred = plain - plain.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / len(plain))
    values, components = values[::-1][:8], components[:, ::-1][:, :8]
    assert model.rows == 400 and np.allclose(model.variances, values, rtol=1e-9)
    assert np.allclose(np.abs((model.components * components).sum(axis=0)), 1, atol=1e-12)
    assert model.identity_error < 1e-9
    assert np.allclose(model.explained, values / np.trace(centred.T @ centred / len(plain)), rtol=1e-9)
    found = {r.vec_id: r for r in rows.collect()}
    assert set(found) == set(range(400))
    sums = [int(x) for x in plain.sum(axis=0)]
    for i, r in found.items():
        assert r.deviation == sum((400 * int(x) - s) ** 2 for x, s in zip(plain[i], sums, strict=True))
    got = np.array([found[i].whitened for i in range(400)])
    assert np.allclose(np.abs(got), np.abs(centred @ components / np.sqrt(values)), atol=1e-7)


def test_whitening_keeps_small_variances_beside_large_ones(spark):
    """The last component has a variance 10^-18 times the first: a decomposition of the covariance would lose it."""
    rng = np.random.default_rng(3)
    plain = np.floor(rng.normal(size=(300, 3)) * [1e10, 1e5, 10]).astype(np.int64)
    _, model = whitening.whitened(vectors_df(spark, plain), most=3)
    exact = np.linalg.svd(plain - plain.mean(axis=0), compute_uv=False) ** 2 / 300
    assert np.allclose(model.variances, exact, rtol=1e-4) and model.identity_error < 1e-4


def test_whitening_of_few_or_dependent_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.integers(-1000, 1000, size=(50, 3))
    _, model = whitening.whitened(vectors_df(spark, np.hstack([base, base, np.full((50, 2), 5)])), most=8)
    assert len(model.variances) == 3 and model.identity_error < 1e-9
    _, few = whitening.whitened(vectors_df(spark, rng.integers(0, 99, size=(3, 6))), most=8)
    assert len(few.variances) == 2
    rows, equal = whitening.whitened(vectors_df(spark, [[4, 5]] * 3), most=8)
    assert equal.components.shape == (2, 0) and [r.whitened for r in rows.collect()] == [[]] * 3
    assert whitening.whitened(vectors_df(spark, [None]), most=8)[1] is None


@pytest.fixture(scope="module")
def model():
    return sentencepieces.read_model()


PARTS = [" ", "  ", "▁", "a", "the", " the", "é", "\n", "\t", "𝄞", "\x00", "<s>", "<unk>", "<0x0A>", "　", "ing", "0", ".", " " * 20]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.one_of(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), st.text(max_size=20)), max_size=4))
def test_ids_equal_the_library_on_odd_texts(texts):
    table = test_ids_equal_the_library_on_odd_texts.__dict__.setdefault("table", sentencepieces.WordTable(sentencepieces.read_model(), 50))
    ids, ends = table.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [table.processor.encode(text) for text in texts]


def test_documents_are_encoded_and_decoded_like_the_library(docs, model):
    processor = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = sentencepieces.with_decoded(sentencepieces.with_ids(docs, model), model).collect()
    wanted = [(r.doc_id, processor.encode(r.text or "")) for r in docs.collect()]
    assert sorted(((r.doc_id, r.ids, r.decoded) for r in found), key=str) == sorted(((i, x, processor.decode(x)) for i, x in wanted), key=str)
    assert sentencepieces.with_ids(docs.limit(0), model).count() == 0


def test_models_that_need_the_whole_text_are_refused(model):
    proto = sentencepieces.sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.pieces[900].piece = "of▁the"
    with pytest.raises(ValueError):
        sentencepieces.check_separable(proto.SerializeToString())


def test_jobs_return_digests(spark, tmp_path, docs):
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "aa bb")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rng = np.random.default_rng(5)
    plain = rng.normal(size=(40, 10)).astype(np.float32)
    odd = [(90, None), (91, [float("nan")] * 10), (92, [None] * 10), (93, [float("inf")] * 10), (94, [1e30] * 10)]
    rows = [(i, v.tolist()) for i, v in enumerate(plain)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))

    tokens = jobs.token_ids_of_documents(spark, str(tmp_path))
    assert tokens.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    processor = sentencepiece.SentencePieceProcessor(model_proto=sentencepieces.read_model())
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in tokens.collect():
        ids = processor.encode(texts[r.doc_id])
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), processor.decode(ids))]
        assert [r.n_tokens, r.ids_sha256, r.decoded_sha256] == [len(ids), *digests]

    drawn = jobs.resampled_documents(spark, str(tmp_path))
    assert drawn.dtypes == [(c, "bigint") for c in ("doc_id", "n_features", "weight", "score", "rank")]
    assert drawn.count() == docs.count()

    white = jobs.whitened_embeddings(spark, str(tmp_path))
    kinds = ["bigint", "int", "bigint", "bigint", "double", "double", "double"]
    assert white.dtypes == list(zip(["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"], kinds, strict=True))
    found = white.toPandas()
    x = np.floor(1024 * plain.astype(float)).astype(np.int64) + 100_000
    assert len(found) == 40 * 8 and set(found.n) == {40} and found.identity_error.max() < 1e-9
    wanted = {i: int(((40 * v - x.sum(axis=0)) ** 2).sum()) for i, v in enumerate(x)}
    assert {i: d for i, d in zip(found.vec_id, found.deviation)} == wanted
    table = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(table.T @ table / 40, np.eye(8), atol=1e-9)
