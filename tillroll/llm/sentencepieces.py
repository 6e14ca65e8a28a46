"""SentencePiece ids of whole texts, by segmenting each distinct word once.

The library replaces spaces with a marker and merges pieces within the whole
text.  A vocabulary whose pieces have markers only at their beginning never
merges across the place where a marker follows another letter, so a text's
ids are those of its marked words, one after the other.  Every task keeps a
table of the distinct marked words it has met: a word is segmented when it
enters the table, and texts are put together from the table by position.

The table belongs to a task and not to the whole corpus.  Words of all texts
would have to be shuffled to meet one common table, several times the size of
the corpus, while a task meets most of its words again and again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

#: The library's marker for a space; one also stands before every text that isn't empty.
MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
#: A full table is emptied, so that a task's memory is bounded however many different words it meets.
TABLE_WORDS = 400_000
#: Texts are put together in runs of about this many letters.
LETTERS_AT_ONCE = 1_000_000


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def check_separable(model: bytes) -> None:
    """Raise ``ValueError`` unless texts may be segmented word by word with ``model``."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    normal = proto.normalizer_spec
    plain = normal.name == "identity" and normal.add_dummy_prefix and normal.escape_whitespaces
    if not plain or normal.remove_extra_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError("the model changes texts before it segments them")
    if any(MARK in piece.piece.lstrip(MARK) for piece in proto.pieces):
        raise ValueError("the model has pieces that reach over a space")


class WordTable:
    """The distinct marked words met so far, each with its ids."""

    def __init__(self, model: bytes, most_words: int = TABLE_WORDS) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.most_words = most_words
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def add(self, words: list[str]) -> None:
        """Segment ``words``, none of which is in the table yet.

        The library marks the beginning of what it is given, so a word's first
        marker is left off.  A marker alone would then be an empty text, which
        it doesn't mark.
        """
        texts = [word[1:] for word in words]
        found = self.processor.encode(texts, num_threads=1)
        alone = self.processor.piece_to_id(MARK)
        found = [ids if text else [alone] for ids, text in zip(found, texts, strict=True)]
        ends = self.ends[-1] + np.cumsum([len(ids) for ids in found])
        self.rows.update(zip(words, range(len(self.rows), len(self.rows) + len(words)), strict=True))
        self.ids = np.concatenate([self.ids, np.array([i for ids in found for i in ids], np.int32)])
        self.ends = np.concatenate([self.ends, ends])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in a row, and where each text's begin and end."""
        marked = [MARKED_WORD.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        if len(self.rows) > self.most_words:
            self.clear()
        words = list(chain.from_iterable(marked))
        if new := [word for word in dict.fromkeys(words) if word not in self.rows]:
            self.add(new)
        places = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        lengths = np.diff(self.ends)[places]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.ends[places] - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, ends[np.concatenate([[0], np.cumsum([len(of_text) for of_text in marked])]).astype(np.int64)]


def _runs(texts: pa.Array) -> Iterator[list[str]]:
    """``texts`` in lists of about ``LETTERS_AT_ONCE`` letters; null texts are empty."""
    run, letters = [], 0
    for text in texts:
        run.append(text.as_py() or "")
        letters += len(run[-1])
        if letters >= LETTERS_AT_ONCE:
            yield run
            run, letters = [], 0
    if run:
        yield run


def with_ids(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids``: every text's ids, without begin or end marks.

    Null and empty texts have none.  Repeated rows are encoded each time, a
    very long text is held as a whole by its task, and further columns of
    ``docs`` are not read.
    """
    check_separable(model)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model)
        for batch in batches:
            at = 0
            for texts in _runs(batch.column(1)):
                ids, ends = table.encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), lists], ["doc_id", "ids"])
                at += len(texts)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encoded, "doc_id long, ids array<int>")


def with_decoded(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids, decoded``: the text that each row's ``ids`` stand for; null ids stand for an empty one."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            lists = batch.column(1)
            # All ids at once: turning lists into Python one by one takes longer than decoding them.
            ids, lengths = lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
            ends = np.cumsum(lengths)
            texts = [processor.decode(ids[start:end].tolist()) for start, end in zip(ends - lengths, ends, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, decoded string")
