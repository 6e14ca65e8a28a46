"""The jobs over whole table folders: columns, types and digests of what they return, odd rows included."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import jobs, simhash

COLUMNS = {
    "packed_documents": "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint",
    "nearest_embeddings": "query_id bigint, rank int, vec_id bigint, score double",
    "judged_urls": "page_id bigint, host string, path string, rule string, verdict string",
    "sharded_documents": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    "near_duplicate_documents": "doc_id bigint, fingerprint string, component_id bigint",
    "main_texts_of_pages": "page_id bigint, url string, text string, n_chars bigint",
    "documents_with_personal_data": "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string",
    "resampled_documents": "doc_id bigint, n_features bigint, weight bigint, score bigint, rank bigint",
    "whitened_embeddings": "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double",
    "token_ids_of_documents": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
}


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).collect()}


@pytest.mark.parametrize("name", COLUMNS)
def test_columns_and_types(spark, odd_dir, name):
    found = getattr(jobs, name)(spark, odd_dir)
    assert ", ".join(f"{column} {kind}" for column, kind in found.dtypes) == COLUMNS[name]
    assert found.count() > 0


def test_packed_pieces_have_the_checksums_of_their_ids(spark, odd_dir, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}
    rows = jobs.packed_documents(spark, odd_dir).collect()
    for r in rows:
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))


def test_digests_of_fingerprints_and_spans(spark, odd_dir, texts):
    groups = jobs.near_duplicate_documents(spark, odd_dir).collect()
    assert {r.doc_id: r.fingerprint for r in groups} == {i: f"{simhash.fingerprint(t.encode(), 4):016x}" for i, t in texts.items()}
    for r in jobs.documents_with_personal_data(spark, odd_dir).collect():
        kinds = [span.split(":")[0] for span in r.spans.split(",") if span]
        base = (r.n_email, r.n_ip, r.n_card, r.n_phone)
        assert all(kinds.count(kind) >= n for kind, n in zip(("email", "ip", "card", "phone"), base, strict=True))
        if len(kinds) == sum(base):
            assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()


def test_pipeline_packs_what_its_stages_keep(spark, odd_dir, texts):
    rows = corpus_pipeline.run(spark, odd_dir).collect()
    assert rows and {r.doc_id for r in rows} <= set(texts)
    assert max(r.offset + len(r.ids) // 4 for r in rows) <= 1024
