"""Packing tokenised documents into training sequences with little padding.

Documents are tokenised and cut into pieces of at most one sequence.  Pieces
are dealt into random groups, and every group is packed on its own by first
fit decreasing: the longest piece first, each into the first sequence with
room.  A tournament tree over the room left in each sequence finds that
sequence in logarithmic time.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_OF_DOCUMENT = 0
GROUP_PIECES = 8192

PIECE_FIELDS = "doc_id long, start long, ids binary, doc_tokens long"

#: Where the vocabulary's tokenizer splits texts into words before merging bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


#: White space, as the split pattern knows it, that is encoded on its own.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def read_ranks(path: str | None = None) -> bytes:
    """The vocabulary file at ``path``, by default ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def encoder(ranks: bytes) -> Callable[[str], list[int]]:
    """The byte-level tokenizer with the vocabulary ``ranks``, from a text to its ids.

    ``<|endoftext|>`` within a text is the special token after the vocabulary's last.
    """
    pairs = (line.split() for line in ranks.splitlines() if line)
    vocabulary = {base64.b64decode(token): int(rank) for token, rank in pairs}
    special = {"<|endoftext|>": max(vocabulary.values()) + 1}
    words = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens=special)
    blank = tiktoken.Encoding("blank", pat_str=r"\s+", mergeable_ranks=vocabulary, special_tokens={})

    def encode(text: str) -> list[int]:
        ids, start = [], 0
        # The split pattern fails on very long white space, so that is cut out; its last character belongs to the next word.
        for run in LONG_BLANK.finditer(text):
            end = run.end() if run.end() == len(text) or text.startswith("<|endoftext|>", run.end()) else run.end() - 1
            ids += words.encode(text[start : run.start()], allowed_special="all")
            ids += blank.encode_ordinary(text[run.start() : end])
            start = end
        return ids + words.encode(text[start:], allowed_special="all")

    return encode


def token_pieces(docs: DataFrame, ranks: bytes, length: int = 1024) -> DataFrame:
    """``doc_id, start, ids, doc_tokens``: every document's tokens in pieces of at most ``length``.

    A document is its text's tokens and an end mark (id 0), so null and empty
    texts are one token; long texts are encoded whole.  ``start`` counts the document's tokens before the
    piece; ``ids`` holds little-endian unsigned 32-bit numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = array("I", [*encode(text.as_py() or ""), END_OF_DOCUMENT]).tobytes()
                rows += [(doc_id, at // 4, ids[at : at + 4 * length], len(ids) // 4) for at in range(0, len(ids), 4 * length)]
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else []
            if columns:
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        cut, PIECE_FIELDS
    )


def first_fit_decreasing(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For pieces of ``sizes`` tokens: the sequence each goes to, numbered from 0, and its offset there."""
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    whole = int((sizes == length).sum())
    sequence[order[:whole]] = np.arange(whole)
    leaves = 1 << max(len(sizes) - whole - 1, 0).bit_length()
    room = [length] * (2 * leaves)
    for piece in order[whole:].tolist():
        size = int(sizes[piece])
        at = 1
        while at < leaves:
            at *= 2
            if room[at] < size:
                at += 1
        sequence[piece], offset[piece] = whole + at - leaves, length - room[at]
        room[at] -= size
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
    return sequence, offset


def pack(pieces: DataFrame, length: int = 1024, seed: int = 7) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, no sequence holding over ``length`` tokens.

    Pieces are dealt out and ordered by a seeded hash, and each run of
    ``GROUP_PIECES`` in a partition is packed on its own, so a task holds one
    group at a time.  ``sequence_id`` is unique, not gapless.
    """
    lot = F.xxhash64(F.lit(seed), "doc_id", "start", F.crc32("ids"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 36
        waiting: list[pa.RecordBatch] = []

        def group(rows: pa.Table) -> pa.Table:
            nonlocal next_id
            sizes = np.array([len(ids) // 4 for ids in rows.column("ids").to_pylist()], np.int64)
            sequence, offset = first_fit_decreasing(sizes, length)
            rows = rows.append_column("sequence_id", pa.array(sequence + next_id)).append_column("offset", pa.array(offset))
            next_id += int(sequence.max()) + 1
            return rows

        for batch in batches:
            waiting.append(batch)
            while sum(b.num_rows for b in waiting) >= GROUP_PIECES:
                rows = pa.Table.from_batches(waiting)
                yield from group(rows.slice(0, GROUP_PIECES)).to_batches()
                waiting = rows.slice(GROUP_PIECES).to_batches()
        if sum(b.num_rows for b in waiting):
            yield from group(pa.Table.from_batches(waiting)).to_batches()

    dealt = pieces.withColumn("lot", lot).repartition("lot").sortWithinPartitions("lot").drop("lot")
    return dealt.mapInArrow(packed, f"{PIECE_FIELDS}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, ranks: bytes, length: int = 1024) -> DataFrame:
    """All ``docs`` packed: ``doc_id, start, ids, doc_tokens, sequence_id, offset`` per piece.

    Rows without an id are packed too.  Repeated rows are packed each time;
    an empty table gives no rows; further columns of ``docs`` are not read.
    """
    return pack(token_pieces(docs, ranks, length), length)
