"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents its predecessor kept and returns the same
columns; the last returns token pieces placed in sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, jobs, line_dedup, packing, quality, simhash
from tillroll.session import run_dir
from tillroll.sources.tables import table_path


def select_quality(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents whose chance of a good grade, learned from the ratings in ``labels``, is at least a half."""
    return quality.selected(docs, jobs.ratings(spark, table_dir), top=2).select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """All documents, without the lines that repeat earlier ones; ``n_chars`` follows the text."""
    cut = line_dedup.without_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that hold no passage of a ``benchmark`` item."""
    return decontamination.without_overlaps(docs, spark.read.parquet(table_path(table_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens: each piece's ids, sequence and place in it."""
    return packing.packed_sequences(docs, packing.read_ranks(), length=1024)


STAGES = [
    ("quality", select_quality),
    ("lines", cut_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages over ``documents``; what each keeps is written to the shared folder before the next begins."""
    docs = spark.read.parquet(table_path(table_dir, "documents"))
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        path = os.path.join(folder, f"stage={number}")
        stage(spark, docs, table_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, table_dir)
