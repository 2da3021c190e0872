"""Approximate nearest neighbours by inner product, over learned partitions.

A graph of nearest neighbours among a sample is cut into parts of equal size that sever few
edges.  A small classifier then learns which part a vector belongs to.  Every vector of the
table is filed under its most probable part; a query visits the most probable parts, as many
as reached the target recall on the sample, and ranks what it finds by exact products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 20_000


@dataclass(frozen=True)
class Router:
    """A one-layer softmax classifier over unit vectors, and how many parts to visit."""

    weights: np.ndarray
    probes: int

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """All parts for each vector, most probable first."""
        return np.argsort(-(_unit(vectors) @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest(queries: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    return np.concatenate([np.argpartition(-(queries[i:i + 512] @ vectors.T), count, axis=1)[:, :count + 1]
                           for i in range(0, len(queries), 512)])


def balanced_parts(near: np.ndarray, depth: int, rng: np.random.Generator) -> np.ndarray:
    """Cuts a neighbour graph (row ``i`` lists neighbours of ``i``) into ``2 ** depth`` equal parts.

    Each cut orders its nodes by a slow-mixing vector of the graph, found by power iteration,
    and splits at the median.
    """
    parts = np.zeros(len(near), np.int64)
    source, target = np.repeat(np.arange(len(near)), near.shape[1]), near.ravel()
    source, target = np.concatenate([source, target]), np.concatenate([target, source])
    for _ in range(depth):
        inside = parts[source] == parts[target]
        a, b = source[inside], target[inside]
        degree = np.bincount(a, minlength=len(parts)) + 1.0
        size = np.bincount(parts)
        x = rng.normal(size=len(parts))
        for _ in range(60):
            x = (x + np.bincount(a, x[b], len(parts))) / degree
            x -= (np.bincount(parts, x * degree) / np.bincount(parts, degree))[parts]
            x /= np.sqrt(np.bincount(parts, x * x) / size + 1e-30)[parts]
        order = np.lexsort((x, parts))
        place = np.empty(len(parts), np.int64)
        place[order] = np.arange(len(parts)) - np.repeat(np.cumsum(size) - size, size)
        parts = 2 * parts + (place >= size[parts] / 2)
        parts = np.unique(parts, return_inverse=True)[1]
    return parts


def train_router(sample: np.ndarray, count: int, recall: float = 0.97, depth: int = 5, seed: int = 3) -> Router:
    """Learns parts from sample vectors, and the visits that find ``recall`` of ``count`` neighbours."""
    rng = np.random.default_rng(seed)
    depth = max(0, min(depth, int(np.log2(max(len(sample), 1) / 64)) if len(sample) >= 64 else 0))
    if not depth:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1)
    unit = _unit(sample)
    parts = balanced_parts(_nearest(unit, unit, 10), depth, rng)
    wanted = np.eye(parts.max() + 1)[parts]
    x = np.column_stack([unit, np.ones(len(unit))])
    weights, momentum, spread = (np.zeros((x.shape[1], wanted.shape[1])) for _ in range(3))
    for step in range(1, 301):
        logits = x @ weights
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        slope = x.T @ (chance / chance.sum(axis=1, keepdims=True) - wanted) / len(x) + 1e-5 * weights
        momentum = 0.9 * momentum + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        weights -= 0.2 * (momentum / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    router = Router(weights, wanted.shape[1])
    asked = rng.choice(len(sample), min(500, len(sample)), replace=False)
    order = router.order(sample[asked])
    rank = np.argsort(order, axis=1)
    home = router.order(sample)[:, 0]
    near = _nearest(sample[asked], sample, min(count, len(sample) - 1))
    visits = np.sort(np.take_along_axis(rank, home[near], axis=1).ravel()) + 1
    return Router(weights, int(visits[min(len(visits) - 1, int(np.ceil(recall * len(visits))))]))


def usable(vector: str) -> Column:
    """True for a vector that is not null or zero and has only finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)


def _best(count: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            return schema.empty_table()
        asked, ids = (t.column("vec_id").to_numpy() for t in (queries, vectors))
        left, right = _matrix(queries.column("vector")), _matrix(vectors.column("vector"))
        out = []
        for low in range(0, len(asked), 256):
            products = left[low:low + 256] @ right.T
            own = asked[low:low + 256, None] == ids
            products[own] = -np.inf
            if len(ids) > count:
                least = np.partition(products, len(ids) - count, axis=1)[:, len(ids) - count]
            else:
                least = np.full(len(products), -np.inf)
            # A little slack keeps every tie; equal vectors then get equal exact products.
            slack = 1e-9 * np.abs(least, where=np.isfinite(least), out=np.zeros_like(least))
            row, at = np.nonzero((products >= (least - slack)[:, None]) & ~own)
            exact = np.concatenate([np.einsum("ij,ij->i", left[low + row[i:i + 65536]], right[at[i:i + 65536]])
                                    for i in range(0, len(row), 65536)] or [np.empty(0)])
            order = np.lexsort((ids[at], -exact, row))
            row, at, exact = row[order], at[order], exact[order]
            nth = np.arange(len(row)) - np.searchsorted(row, row)
            keep = nth < count
            out.append(pa.table([asked[low + row[keep]], ids[at[keep]], exact[keep]], schema=schema))
        return pa.concat_tables(out)
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20, recall: float = 0.97,
                       sample_rows: int = 8192, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``count`` nearest found rows of ``vectors`` for each of ``queries``, by inner product.

    Both tables have ``vec_id`` and ``vector`` (numbers, of one length).  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score`` in double precision; ties go to the smaller id,
    and a row is never its own neighbour.  Vectors that are null, zero or hold a null or
    non-finite component take no part, nor do rows without an id.  An id counts once: of rows
    that share it, the one with the smallest vector.  The partitions are learned from about ``sample_rows``
    rows; every row is indexed.  A part with many rows is searched in blocks of about
    ``block_rows``, so equal vectors cannot fill one task.
    """
    def clean(table: DataFrame) -> DataFrame:
        return (table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"))
                .filter(F.col("vec_id").isNotNull() & usable("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector")))

    spark, vectors, queries = vectors.sparkSession, clean(vectors), clean(queries)
    rows = vectors.count()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = int((1 << 30) * min(1.0, sample_rows / rows))
    sample = vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= share).select("vector").toArrow()
    if not sample.num_rows:
        sample = vectors.select("vector").limit(1).toArrow()
    router = train_router(_matrix(sample.column("vector")), count, recall)
    shared = spark.sparkContext.broadcast(router)

    def route(visits: int):
        def run(batches):
            for batch in batches:
                if batch.num_rows:
                    order = shared.value.order(_matrix(batch.column(1)))[:, :visits]
                    parts = pa.ListArray.from_arrays(
                        np.arange(len(order) + 1, dtype=np.int32) * order.shape[1], order.astype(np.int32).ravel())
                    yield pa.RecordBatch.from_arrays([*batch.columns, parts], names=["vec_id", "vector", "parts"])
        return run

    schema = "vec_id long, vector array<double>, parts array<int>"
    filed = vectors.mapInArrow(route(1), schema).select("vec_id", "vector", F.col("parts")[0].alias("part"))
    asked = queries.mapInArrow(route(router.probes), schema).select("vec_id", "vector", F.explode("parts").alias("part"))
    sizes = {r.part: r.n // block_rows + 1 for r in filed.groupBy("part").agg(F.count("*").alias("n")).collect()}
    askers = {r.part: r.n // block_rows + 1 for r in asked.groupBy("part").agg(F.count("*").alias("n")).collect()}

    def blocks(counts: dict[int, int]) -> Column:
        known = [F.lit(x) for k, n in counts.items() for x in (k, n)]
        return F.coalesce(F.create_map(*known)[F.col("part")], F.lit(1)) if known else F.lit(1)

    def dealt(table: DataFrame, own: dict[int, int], others: dict[int, int], names: tuple[str, str]) -> DataFrame:
        return (table.withColumn(names[0], F.pmod(F.xxhash64("vec_id"), blocks(own)).cast("int"))
                .withColumn(names[1], F.explode(F.sequence(F.lit(0), blocks(others) - 1))))

    left = dealt(asked, askers, sizes, ("q", "v")).groupBy("part", "q", "v")
    right = dealt(filed, sizes, askers, ("v", "q")).groupBy("part", "q", "v")
    found = left.cogroup(right).applyInArrow(_best(count), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
