"""Exact search for the largest inner products, with candidates ruled out by their distances to pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keepwise.llm.columns import store

PIVOTS = 16
QUERY_BLOCK = 20_000
"""Queries, about, that one pass over the candidates answers; they are broadcast."""
CANDIDATE_BLOCK = 50_000
"""Candidates that a task holds at once."""


def quantize(vectors: DataFrame, scale: float = 256, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(``id``, ``vector``): ``floor(scale * x)`` of each component; rows without an id, null vectors and those
    holding a null or non-finite component are left out."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull()).where(finite).select(
        F.col(vec_id).cast("long").alias("id"),
        F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long")).alias("vector"))


def largest_products(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates of largest inner product with each query: (``query_id``, ``rank``, ``id``, ``score``).

    Both tables hold (``id``, ``vector``: array of long).  A query never finds
    its own id; equal scores rank by smaller id; a query with fewer than ``k``
    candidates gets all.  Vectors meet only those of their own length.

    Queries come in blocks of bounded size, sent to all candidates one after
    another; each block's result is stored before the next is read.  In a
    task, distances to pivots bound each candidate's distance from below and
    so its product from above; products are worked out in the order of these
    bounds until no bound left can reach the ``k``-th best.
    """
    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        shared = queries.sparkSession.sparkContext.broadcast(_by_length(rows))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            best: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
            for table in _gathered(batches):
                for length, (ids, vectors) in _by_length(table).items():
                    if length in shared.value:
                        _search_block(*shared.value[length], ids, vectors, k, best.setdefault(length, []))
            for length, kept in best.items():
                names = shared.value[length][0]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(names, [len(s) for s, _ in kept])),
                    pa.array(np.concatenate([i for _, i in kept])), pa.array(np.concatenate([s for s, _ in kept]))],
                    names=["query_id", "id", "score"])

        part = store(candidates.mapInArrow(search, "query_id long, id long, score long"))
        shared.destroy()
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "id", "score")


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= CANDIDATE_BLOCK:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _by_length(rows: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors, as one matrix for each vector length."""
    ids = rows["id"].to_numpy()
    vectors = rows["vector"].combine_chunks()
    vectors = vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors
    if not len(ids):
        return {}
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = {}
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        out[int(length)] = ids[at], vectors.take(pa.array(at)).flatten().to_numpy().reshape(len(at), length)
    return out


def _pivots(vectors: np.ndarray) -> np.ndarray:
    """Some of ``vectors``, each far from those before it."""
    chosen = [0]
    apart = np.full(len(vectors), np.inf)
    while len(chosen) < min(PIVOTS, len(vectors)):
        apart = np.minimum(apart, ((vectors - vectors[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(apart.argmax()))
    return vectors[chosen]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                  best: list[tuple[np.ndarray, np.ndarray]]) -> None:
    """Bring ``best``, the (scores, ids) of each query so far, up to date with a block of candidates."""
    if not best:
        best.extend([(np.empty(0, np.int64), np.empty(0, np.int64))] * len(query_ids))
    as_floats = vectors.astype(float)
    pivots = _pivots(queries.astype(float))
    to_pivots = _distances(pivots, as_floats)
    from_queries = _distances(queries.astype(float), pivots)
    norms, query_norms = (as_floats ** 2).sum(1), (queries.astype(float) ** 2).sum(1)
    for q, name in enumerate(query_ids):
        apart = np.zeros(len(ids))
        for p in range(len(pivots)):
            np.maximum(apart, np.abs(to_pivots[p] - from_queries[q, p]), out=apart)
        # The slack covers rounding in the distances, so that a bound is never too low.
        reach = (norms + query_norms[q]) * (0.5 + 1e-9) - apart * np.maximum(apart - 1e-3, 0) / 2 + 1
        reach[ids == name] = -np.inf
        scores, found = best[q]
        step, floor = 64, scores[k - 1] if len(scores) >= k else -np.inf
        left = np.flatnonzero((reach >= floor) & (reach > -np.inf))
        while len(left):
            if len(left) > step:
                split = np.argpartition(-reach[left], step)
                now, left = left[split[:step]], left[split[step:]]
            else:
                now, left = left, left[:0]
            scores, found = np.concatenate((scores, vectors[now] @ queries[q])), np.concatenate((found, ids[now]))
            order = np.lexsort((found, -scores))[:k]
            scores, found = scores[order], found[order]
            if len(scores) >= k:
                left = left[reach[left] >= scores[k - 1]]
            step *= 4
        best[q] = scores, found
