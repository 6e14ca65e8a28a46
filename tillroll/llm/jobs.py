"""One job per operator: ``job(spark, table_dir) -> DataFrame`` over ``<table_dir>/<name>.parquet``.

A job reads its whole table, applies the operator with its usual settings and
returns the rows that other tools consume: ids, positions and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    decontamination,
    line_dedup,
    neighbours,
    packing,
    page_text,
    personal_data,
    quality,
    resampling,
    sentencepieces,
    sharding,
    simhash,
    url_filter,
    whitening,
)
from tillroll.sources.tables import table_path

URL_RULES = (
    url_filter.Rule("com", "/", allow=True),
    url_filter.Rule("example.com", "/en/", allow=False),
    url_filter.Rule("www.example.com", "/en/", allow=True),
    url_filter.Rule("net", "/es/", allow=False),
    url_filter.Rule("net", "/fr/", allow=False),
)


def _table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, name))


def near_duplicate_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of near copies among ``documents``: ``doc_id, fingerprint, component_id``."""
    groups = simhash.near_duplicate_groups(_table(spark, table_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens from ``documents``, one row per piece with the checksum of its token ids."""
    pieces = packing.packed_sequences(_table(spark, table_dir, "documents"), packing.read_ranks(), length=1024)
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def judged_urls(spark: SparkSession, table_dir: str) -> DataFrame:
    """The verdict on every url of ``pages``: ``page_id, host, path, rule, verdict``."""
    return url_filter.judged_pages(_table(spark, table_dir, "pages"), URL_RULES)


def sharded_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """All ``documents`` in 24 shards with equal mixtures of sources, with each text's stored size and checksum."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _table(spark, table_dir, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "source",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return sharding.stratified_shards(rows, "doc_id", "source", shards=24).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def _listed(spans: str) -> Column:
    """A list of spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_with_personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Personal data in every text of ``documents``: counts by kind, and the spans found by pattern and by classifier."""
    found = personal_data.personal_data(_table(spark, table_dir, "documents"))
    counts = [
        F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(_listed("base").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans")
    )


def leaked_benchmark_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ``documents`` that hold a passage of a ``benchmark`` item: ``doc_id, item_id, same_words, words``."""
    found = decontamination.benchmark_overlaps(_table(spark, table_dir, "documents"), _table(spark, table_dir, "benchmark"))
    return found.select("doc_id", "item_id", "same_words", "words")


def documents_without_repeated_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """All ``documents`` with lines cut that repeat earlier ones: ``doc_id, text, removed_lines``."""
    cut = line_dedup.without_repeated_lines(_table(spark, table_dir, "documents"))
    return cut.select("doc_id", "text", "removed_lines")


def ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Grades from ``labels``: 0 for toxic documents, 1 for other poor ones, 2 for good ones."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return _table(spark, table_dir, "labels").select("doc_id", grade.alias("grade"))


def selected_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ``documents`` worth training on: ``doc_id, expected_grade, top_chance``."""
    docs = _table(spark, table_dir, "documents").select("doc_id", "text")
    return quality.selected(docs, ratings(spark, table_dir), top=2).select("doc_id", "expected_grade", "top_chance")


def main_texts_of_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The main text of all ``pages``: ``page_id, url, text, n_chars``."""
    texts = page_text.page_texts(_table(spark, table_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` by inner product for every twentieth: ``query_id, rank, vec_id, score``."""
    return neighbours.nearest_vectors(_table(spark, table_dir, "embeddings"), query_every=20, count=20)


def resampled_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """A tenth of the ``documents`` drawn to resemble ``benchmark``: ``doc_id, n_features, weight, score, rank``."""
    docs, target = (_table(spark, table_dir, name) for name in ("documents", "benchmark"))
    return resampling.importance_ranks(docs, target).select("doc_id", "n_features", "weight", "score", "rank")


def whitened_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The first eight whitened components of all ``embeddings``, a row each, with the quality of the whole fit.

    Vectors are brought to whole numbers, in steps of 1/1024, so that sums are
    exact.  Those with an entry of 2^40 or more take no part either.
    """
    # NaN is above all numbers; an entry without steps takes its vector out.
    steps = F.transform("embedding", lambda c: F.when(F.abs(c) < 2.0**40, F.floor(c.cast("double") * 1024) + 100000))
    vectors = _table(spark, table_dir, "embeddings").select("vec_id", steps.alias("vector"))
    rows, fit = whitening.whitened(vectors, most=8)
    count, explained, error = (fit.rows, fit.explained.tolist(), fit.identity_error) if fit else (0, [], 0.0)
    shares = F.array(*[F.lit(share) for share in explained]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(count).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def token_ids_of_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """SentencePiece ids of all ``documents`` and their decoded texts, as counts and digests."""
    model = sentencepieces.read_model()
    found = sentencepieces.with_decoded(sentencepieces.with_ids(_table(spark, table_dir, "documents"), model), model)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
