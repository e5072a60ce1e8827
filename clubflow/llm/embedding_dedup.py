"""Near-duplicate embeddings by Euclidean p-stable hashing.

Normalised vectors are projected on random Gaussian directions and the
projections are cut into cells of fixed width; ``projections`` cells together
name a bucket, in each of ``tables`` independent tables. Vectors that share a
bucket are compared exactly, in double precision.

For unit vectors a cosine of 0.98 is a distance of 0.2. With the default width,
8 projections and 32 tables such a pair shares at least one bucket with
probability above 0.9998; closer pairs with still more.

Exact copies are collapsed first. A bucket with more vectors than
``BLOCK`` is compared block against block in separate tasks. Only link counts
and one edge per vector leave a task, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubflow.llm.common import reshuffled, written
from clubflow.llm.vectors import matrix, usable
from clubflow.operators.components import connected_components

BLOCK = 512
CELL_WIDTH = 1.0
SEED = 7


def _signatures(vectors: np.ndarray, projections: int, tables: int) -> np.ndarray:
    """One bucket number (int64) per vector and table."""
    rng = np.random.default_rng([SEED, vectors.shape[1]])
    directions = rng.standard_normal((vectors.shape[1], tables * projections))
    shifts = rng.uniform(0, CELL_WIDTH, tables * projections)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cells = np.floor((unit @ directions + shifts) / CELL_WIDTH).astype(np.int64)
    mixer = rng.integers(1, 1 << 62, projections, dtype=np.int64) | 1
    with np.errstate(over="ignore"):
        return (cells.reshape(len(vectors), tables, projections) * mixer).sum(axis=2)


def _local_roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For n rows joined by the links (i, j): the smallest row number each row can reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _compare(rows: pa.Table, min_cosine: float) -> pa.RecordBatch:
    """Link counts and edges among rows sorted so that each comparison group is one run."""
    task, table, half = (rows.column(c).to_numpy() for c in ("task", "table", "half"))
    ids, copies = rows.column("class_id").to_numpy(), rows.column("copies").to_numpy()
    signatures = np.array(rows.column("signatures").to_pylist(), dtype=np.int64)
    lists = rows.column("vector").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    links, found = np.zeros(len(ids), np.int64), [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for dims in np.unique(sizes):
        at = np.flatnonzero(sizes == dims)
        vectors = matrix(lists.take(pa.array(at)), int(dims))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        runs = task[at]
        step = 1
        while step < len(at):
            near = np.flatnonzero(runs[step:] == runs[:-step])
            if not len(near):
                break
            a, b = at[near], at[near + step]
            near = near[(half[a] == 0) | (half[a] != half[b])]
            near = near[np.einsum("ij,ij->i", vectors[near], vectors[near + step]) >= min_cosine]
            a, b = at[near], at[near + step]
            # A pair that already met in an earlier table was counted there.
            same = signatures[a] == signatures[b]
            new = same.argmax(axis=1) == table[a]
            a, b = a[new], b[new]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            found.append((a, b))
            step += 1
    i, j = (np.concatenate(x) for x in zip(*found))
    hit = np.flatnonzero(links)
    roots = _local_roots(len(ids), i, j)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[hit]), pa.array(links[hit]), pa.array(ids[roots[hit]])], ["class_id", "links", "root"]
    )


def near_duplicates(
    vectors: DataFrame, min_cosine: float = 0.98, projections: int = 8, tables: int = 32
) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``, ``label``) with its links and group.

    Only vectors with equal, non-NULL labels and equal lengths are compared.
    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` reachable over links) and ``kept``.

    Vectors that are NULL, zero, empty or hold NULL or non-finite components
    link with nothing, and are groups of their own. Repeated rows are separate
    vectors that link with each other. Other columns are ignored. An empty
    table gives an empty result.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)).alias("vector"),
        F.col("label").cast("string"),
    )
    compared = F.col("label").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(compared, F.col("vector"))).withColumn(
        "class_key", F.when(F.col("vector").isNotNull(), F.sha2(F.to_json(F.struct("label", "vector")), 256))
    )
    classes = written(
        rows.where(F.col("class_key").isNotNull())
        .groupBy("class_key")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
            F.first("label").alias("label"),
        )
        .withColumn("class_id", F.xxhash64("class_key")),
        "vector-classes",
    )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            signed = np.zeros((len(lists), tables), np.int64)
            for dims in np.unique(sizes):
                at = np.flatnonzero(sizes == dims)
                signed[at] = _signatures(matrix(lists.take(pa.array(at)), int(dims)), projections, tables)
            offsets = pa.array(np.arange(len(lists) + 1, dtype=np.int32) * tables)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(signed.ravel()))], ["class_id", "signatures"]
            )

    signed = written(
        classes.select("class_id", "vector").mapInArrow(sign, "class_id long, signatures array<long>"), "vector-signatures"
    )
    entries = classes.select("class_id", "label").join(signed, "class_id").select(
        "class_id", "label", F.posexplode("signatures").alias("table", "bucket")
    )
    key = F.xxhash64("label", "table", "bucket")
    entries = entries.select("class_id", "table", key.alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").withColumnRenamed("bucket", "of")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.hash("class_id"), F.col("blocks"))
    # Each vector meets every block of its bucket once: its own (half 0) and each other one.
    meetings = (
        entries.join(shared, reshuffled(F.col("bucket"), F.col("of")))
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "class_id",
            "table",
            F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
            F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("half"),
        )
    )
    described = classes.select("class_id", "copies", "vector").join(signed, "class_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            tasks = held.column("task").to_numpy()
            cut = int(np.flatnonzero(tasks == tasks[-1])[0])  # the last run may go on in the next batch
            if cut:
                yield _compare(held.slice(0, cut), min_cosine)
                held = held.slice(cut)
        if held is not None:
            yield _compare(held, min_cosine)

    found = written(
        meetings.join(described, "class_id")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(compare, "class_id long, links long, root long"),
        "vector-links",
    )
    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "class_id", "root").withColumnRenamed("node", "class_id")
    rooted = (
        classes.select("class_id", "class_key", "first_id", "copies")
        .join(links, "class_id", "left")
        .join(groups, "class_id", "left")
        .withColumn("root", F.coalesce("component", "class_id"))
    )
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    answer = rooted.join(firsts, "root").select(
        F.col("class_key").alias("of"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id",
    )
    return rows.select("vec_id", "class_key").join(
        answer, reshuffled(F.col("class_key"), F.col("of")), "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
