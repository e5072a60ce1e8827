"""Exact top-k inner-product search with vector-approximation cells.

Vectors are packed into blocks of about ``BLOCK`` rows. A block holds every
vector twice: as coarse cells, and exactly. A query first scans the cells,
which bound its inner product with each vector from above, then reads exact
vectors in the order of that bound until the k-th best exact score is at least
the next bound. Nothing that could still enter the top k is skipped.

Groups of queries meet every block by an equality join on the block number, so
the work is spread over blocks and no side is broadcast. They do so in rounds,
each over ``GROWTH`` times as many blocks as all before it. Blocks are random
samples, so the k-th best row so far is a floor that only about ``GROWTH`` * k
rows of the next round reach, and blocks return those alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubflow.llm.common import written
from clubflow.llm.vectors import usable
from clubflow.operators.lookup import never_broadcast

BLOCK = 2048
CELL_BITS = 2  # a cell holds the integers that agree above their two lowest bits
GROWTH = 8
_LOWEST = np.iinfo(np.int64).min
_EXACT_IN_FLOAT64 = 2.0**53


def _narrow(numbers: np.ndarray) -> bytes:
    """The integers in as few bytes each as the largest needs."""
    low, high = int(numbers.min()), int(numbers.max())
    kind = next(t for t in (np.int8, np.int16, np.int32, np.int64) if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
    return numbers.astype(kind).tobytes()


def _wide(packed: bytes, rows: int, dims: int) -> np.ndarray:
    """What ``_narrow`` packed, as a matrix of 64-bit integers."""
    return np.frombuffer(packed, f"<i{len(packed) // (rows * dims)}").astype(np.int64).reshape(rows, dims)


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    """One packed row for the vectors of a block that have the same length."""
    vectors = np.array(rows["v"].tolist(), dtype=np.int64).reshape(len(rows), -1)
    return pd.DataFrame(
        {
            "dims": [vectors.shape[1]],
            "block": [int(rows["block"].iloc[0])],
            "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
            "asks": [rows["asks"].to_numpy(np.uint8).tobytes()],
            "cells": [_narrow(vectors >> CELL_BITS)],
            "exact": [_narrow(vectors)],
        }
    )


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products: by floating point where that is exact, else in integers."""
    bound = float(np.abs(queries.astype(np.float64)).max(initial=0)) * float(np.abs(vectors.astype(np.float64)).max(initial=0))
    if bound * max(1, vectors.shape[1]) < _EXACT_IN_FLOAT64:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries @ vectors.T


def best_in_block(
    queries: np.ndarray,
    own: np.ndarray,
    floors: np.ndarray,
    ids: np.ndarray,
    cells: np.ndarray,
    exact: np.ndarray,
    k: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its k best rows of one block: (query row, rows, scores).

    ``own[q]`` is the query's own row in this block, or -1. ``floors[q]`` holds the
    score and id of the k-th best row known so far; only better rows are returned.
    """
    half = ((1 << CELL_BITS) - 1) / 2
    centres = cells.astype(np.float64) * (1 << CELL_BITS) + half
    wide = queries.astype(np.float64)
    reach = np.abs(wide).sum(axis=1) * half
    bounds = wide @ centres.T + reach[:, None]
    bounds += np.abs(bounds) * 1e-9 + 1e-6  # rounding never lowers a bound
    for q, (floor, floor_id) in enumerate(floors):
        bound = bounds[q]
        if own[q] >= 0:
            bound[own[q]] = -np.inf
        order = np.flatnonzero(bound >= floor)
        order = order[np.argsort(-bound[order], kind="stable")]
        read, best, scores = 0, np.zeros(0, np.int64), np.zeros(0, np.int64)
        step = max(2 * k, 64)
        while read < len(order):
            if len(best) == k and bound[order[read]] < scores[-1]:
                break
            new = order[read : read + step]
            read += len(new)
            found = _scores(queries[q : q + 1], exact[new])[0]
            better = (found > floor) | ((found == floor) & (ids[new] < floor_id))
            best = np.concatenate([best, new[better]])
            scores = np.concatenate([scores, found[better]])
            top = np.lexsort((ids[best], -scores))[:k]
            best, scores = best[top], scores[top]
        if len(best):
            yield q, best, scores


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` highest integer inner products of every query row with all other rows.

    ``vectors`` has ``vec_id`` and ``embedding``; each component x counts as
    floor(scale * x). Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``.

    Vectors that are NULL or empty or hold NULL or non-finite components take no part,
    nor do rows without an id. Vectors of different lengths are not compared.
    Every row is its own candidate only where it is repeated: a repeated row
    is another row. Fewer than k candidates give fewer ranks. Other columns
    are ignored. Scores are exact up to the range of a long.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(
        usable(F.col("embedding")) & (F.size("embedding") > 0) & F.col("vec_id").isNotNull()
    ).select(
        F.col("vec_id").cast("long"), whole.alias("v"), F.coalesce(is_query, F.lit(False)).cast("int").alias("asks")
    )
    rows = written(rows, "topk-vectors")
    n_blocks = max(1, -(-rows.count() // BLOCK))
    blocks = written(
        rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int"))
        .withColumn("dims", F.size("v"))
        .groupBy("dims", "block")
        .applyInPandas(_pack, "dims int, block int, ids binary, asks binary, cells binary, exact binary"),
        "topk-blocks",
    )

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for r in batch.itertuples():
                at = np.flatnonzero(np.frombuffer(r.asks, np.uint8))
                if len(at):
                    asked = _wide(r.exact, len(r.asks), r.dims)[at]
                    ids = np.frombuffer(r.ids, np.int64)[at]
                    out.append((r.dims, r.block, ids.tobytes(), at.tobytes(), _narrow(asked)))
            yield pd.DataFrame(out, columns=["dims", "home", "query_ids", "rows", "queries"])

    queries = written(
        blocks.select("dims", "block", "ids", "asks", "exact").mapInPandas(
            pick, "dims int, home int, query_ids binary, rows binary, queries binary"
        ),
        "topk-queries",
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids, asked = (np.frombuffer(r[c], np.int64) for c in ("ids", "query_ids"))
                asking = _wide(r["queries"], len(asked), r["dims"])
                own = np.frombuffer(r["rows"], np.int64) if r["home"] == r["block"] else np.full(len(asked), -1)
                cells, exact = (_wide(r[c], len(ids), r["dims"]) for c in ("cells", "exact"))
                floors = np.full((len(asked), 2), _LOWEST)
                if r["floor_rows"]:
                    at = np.searchsorted(np.frombuffer(r["rows"], np.int64), r["floor_rows"])
                    floors[at] = np.column_stack([r["floor_scores"], r["floor_ids"]])
                found = list(best_in_block(asking, own, floors, ids, cells, exact, k))
                if found:
                    counts = [len(rows) for _, rows, _ in found]
                    which = np.repeat([q for q, _, _ in found], counts)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(asked[which]),
                            pa.array(np.full(len(which), r["dims"], np.int32)),
                            pa.array(np.full(len(which), r["home"], np.int32)),
                            pa.array(np.frombuffer(r["rows"], np.int64)[which]),
                            pa.array(ids[np.concatenate([rows for _, rows, _ in found])]),
                            pa.array(np.concatenate([scores for _, _, scores in found])),
                        ],
                        ["query_id", "dims", "home", "row", "vec_id", "score"],
                    )

    found_schema = "query_id long, dims int, home int, row long, vec_id long, score long"
    order = Window.partitionBy("query_id", "dims", "home", "row").orderBy(F.desc("score"), "vec_id")
    best = vectors.sparkSession.createDataFrame([], f"{found_schema}, rank int")
    done = 0
    while done < n_blocks:
        until = min(n_blocks, max(1, done * GROWTH))
        floors = (
            best.where(F.col("rank") == k)
            .groupBy("dims", "home")
            .agg(F.collect_list(F.struct("row", "score", "vec_id")).alias("f"))  # at most a block's rows
            .select("dims", "home", F.col("f.row").alias("floor_rows"), F.col("f.score").alias("floor_scores"),
                    F.col("f.vec_id").alias("floor_ids"))
        )
        spread = queries.join(floors, ["dims", "home"], "left").withColumn(
            "block", F.explode(F.sequence(F.lit(done), F.lit(until - 1)))
        )
        meetings = (
            never_broadcast(spread)
            .join(blocks.select("dims", "block", "ids", "cells", "exact"), ["dims", "block"])
        )
        found = best.drop("rank").unionByName(meetings.mapInArrow(search, found_schema))
        best = written(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "topk-best")
        done = until
    return best.select("query_id", "rank", "vec_id", "score")
