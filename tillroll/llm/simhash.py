"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint is the majority vote of the 64-bit hashes of a text's word
shingles, so texts that share most shingles differ in few bits.  To find all
pairs within ``max_bits`` the fingerprint is cut into ``max_bits // 2 + 1``
segments: one of them then differs in at most one bit.  Every segment is
indexed once per bit position with that bit deleted, so such a pair meets
under at least one key, and only meeting pairs are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components, saved

HASH_SEED = 42
VOTES_AT_ONCE = 1 << 16
SMALL_RUN = 24


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of UTF-8 ``text`` as an unsigned 64-bit number; 0 when it has no words.

    ASCII letters are lower-cased and words are split at ASCII white space.
    Shingles are runs of ``shingle_words`` words joined by single spaces,
    repeats included; a shorter text is one shingle.  A bit is set when more
    than half of the shingle hashes have it set.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), VOTES_AT_ONCE):
        part = zip(starts[at : at + VOTES_AT_ONCE], ends[at : at + VOTES_AT_ONCE], strict=True)
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in part), np.dtype("<u8"))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long with the same bits) of every row of ``docs``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            column = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), column], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, fingerprint long")


def _segment_masks(max_bits: int) -> list[int]:
    """One mask per segment and deleted bit: the segment's bits without that one, as signed longs."""
    cuts = np.linspace(0, 64, max_bits // 2 + 2).round().astype(int).tolist()
    masks = []
    for low, high in zip(cuts, cuts[1:], strict=False):
        segment = (1 << high) - (1 << low)
        masks += [segment & ~(1 << bit) for bit in range(low, high)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _run_links(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the fingerprints of one long run, at most one per fingerprint.

    Each fingerprint reached is compared only with those not yet reached, so
    a dense group costs little more than its size.
    """
    left, found = np.unique(prints), []
    while len(left):
        group, left = [left[:1]], left[1:]
        for reached in group:
            for one in reached:
                near = np.bitwise_count(left ^ one) <= max_bits
                if near.any():
                    group.append(left[near])
                    left = left[~near]
        members = np.concatenate(group)
        if len(members) > 1:
            found.append((members[1:], np.full(len(members) - 1, members[0])))
    return found


def _key_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a key, given in key order."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    found = []
    for start, size in zip(starts[sizes > SMALL_RUN], sizes[sizes > SMALL_RUN], strict=True):
        found += _run_links(prints[start : start + size], max_bits)
    small = np.repeat(sizes <= SMALL_RUN, sizes)
    keys, prints = keys[small], prints[small]
    for lag in range(1, min(SMALL_RUN, len(keys))):
        same = np.flatnonzero(keys[lag:] == keys[:-lag])
        if not len(same):
            break
        a, b = prints[same], prints[same + lag]
        near = np.bitwise_count(a ^ b) <= max_bits
        found.append((a[near], b[near]))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    pairs = np.unique(np.stack([np.concatenate(side) for side in zip(*found, strict=True)]), axis=1)
    return pairs[0], pairs[1]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: links that connect all distinct fingerprints at most ``max_bits`` apart.

    ``prints`` has one column of distinct fingerprints.  Not every near pair
    is listed, but each is connected by the links.
    """
    (name,) = prints.columns
    variants = [F.xxhash64(F.lit(i), F.col(name).bitwiseAND(F.lit(m))) for i, m in enumerate(_segment_masks(max_bits))]
    keyed = prints.select(F.explode(F.array(*variants)).alias("key"), F.col(name).alias("print"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in chain(batches, [None]):
            if batch is not None:
                keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
                prints = np.concatenate([prints, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            whole = np.searchsorted(keys, keys[-1]) if batch is not None and len(keys) else len(keys)
            if whole:
                a, b = _key_links(keys[:whole], prints[:whole], max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
                keys, prints = keys[whole:], prints[whole:]

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(linked, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id, fingerprint, component_id``: each row of ``docs`` with its group of near copies.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the lowest id that can be reached
    over links, the document's own included.  Null, empty and blank texts have
    fingerprint 0 and are linked like any other.  Equal fingerprints are
    linked by one row, so a large group of copies costs as much as one text.
    Rows without an id get their group's lowest id; a group without any has
    none.  Further columns of ``docs`` are not read.
    """
    hashed = saved(fingerprints(docs, shingle_words))
    distinct = saved(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return hashed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The rows of ``docs``, with all their columns, that have the lowest id of their group of near copies.

    Rows with equal ids are one document.  Rows without an id stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, F.col("doc_id") == F.col("copy_id"), "left_anti")
