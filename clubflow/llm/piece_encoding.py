"""Encoding documents into piece numbers and back.

The piece model is a broadcast variable of bounded size; each task segments a
word once and remembers it, so the cost per document is a lookup per word.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubflow.llm.common import shipped
from clubflow.llm.pieces import PieceModel

# Words a task remembers; it starts over when there are more, so its memory stays bounded.
REMEMBERED_WORDS = 500_000
# Longer words are rare and not worth remembering.
LONGEST_REMEMBERED = 64
# Bounds the piece numbers held as Python objects.
DOCS_AT_ONCE = 256


class _Encoder:
    """Segments texts inside one task and remembers the words it has seen."""

    def __init__(self, model: PieceModel):
        self.model, self.known = model, {}

    def __call__(self, text: str) -> np.ndarray:
        known, ids = self.known, []
        for word in self.model.words(text):
            found = known.get(word)
            if found is None:
                found = self.model.segment(word)
                if len(word) <= LONGEST_REMEMBERED:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    known[word] = found
            ids += found
        return np.array(ids, np.int32)


def _encoded(batches: Iterator[pa.RecordBatch], model: PieceModel, check: bool) -> Iterator[pa.RecordBatch]:
    encoder, table = _Encoder(model), model.decoding_table()
    for batch in batches:
        for at in range(0, batch.num_rows, DOCS_AT_ONCE):
            part = batch.slice(at, DOCS_AT_ONCE)
            texts = part.column(1).to_pylist()
            arrays = [encoder(text or "") for text in texts]
            offsets = pa.array(np.cumsum([0, *map(len, arrays)]).astype(np.int32))
            missing = pa.array([text is None for text in texts])
            columns = {"doc_id": part.column(0), "ids": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(arrays)), mask=missing)}
            if check:
                columns["n_tokens"] = pa.array(map(len, arrays), pa.int64())
                same = [None if t is None else model.decode(ids, table) == t for t, ids in zip(texts, arrays)]
                columns["restored"] = pa.array(same, pa.bool_())
            yield pa.RecordBatch.from_pydict(columns)


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id`` and ``ids`` (array of piece numbers) for every row of ``docs`` (``doc_id``, ``text``).

    A NULL text has NULL ids, an empty one an empty array. Rows are independent,
    so repeated rows and ids give repeated results. Other columns are ignored.
    """
    shared = shipped(docs.sparkSession, model)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _encoded(batches, pickle.loads(shared.value), False), "doc_id long, ids array<int>"
    )


def encode_checked(docs: DataFrame, model: PieceModel) -> DataFrame:
    """As ``encode``, with ``n_tokens`` and ``restored``: whether decoding gives exactly the text back.

    NULL texts have no tokens and a NULL ``restored``. The check happens in the
    task that encodes, so the text is read once.
    """
    shared = shipped(docs.sparkSession, model)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _encoded(batches, pickle.loads(shared.value), True),
        "doc_id long, ids array<int>, n_tokens long, restored boolean",
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id`` and ``text`` for every row of ``encoded`` (``doc_id``, ``ids``); NULL ids give a NULL text."""
    shared = shipped(encoded.sparkSession, model)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pickle.loads(shared.value)
        table = pieces.decoding_table()
        for batch in batches:
            texts = [pieces.decode(np.asarray(x.values), table) if x.is_valid else None for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(per_batch, "doc_id long, text string")
