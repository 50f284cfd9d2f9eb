"""Nearest neighbours of a query set by a block matrix join.

Queries and candidates meet in tiles. A tile's distances are first computed
from vectors rounded to 8 bits; the rounding errors bound how far off they can
be, and only candidates that may still be among the nearest are measured again
on the original numbers.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.storage import stored
from playmart.llm.vectors import by_width, usable

TILE = 1000


def rounded(matrix: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """8-bit matrix, its scale, and the length of each row's rounding error."""
    scale = float(np.abs(matrix).max()) / 127
    small = np.rint(matrix / scale).astype(np.int8)
    return small, scale, np.linalg.norm(matrix - small * scale, axis=1)


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray,
                    count: int) -> Iterator[tuple[int, int, float]]:
    """(query id, id, distance) of each query's ``count`` nearest candidates, itself left out."""
    small_q, scale_q, error_q = rounded(queries)
    small_c, scale_c, error_c = rounded(candidates)
    # Products of 8-bit numbers are whole; float32 sums them exactly up to 2 ** 24, float64 beyond.
    exact = np.float32 if queries.shape[1] * 127 * 127 < 1 << 24 else np.float64
    products = (small_q.astype(exact) @ small_c.astype(exact).T).astype(np.float64)
    squares_q = (small_q.astype(np.float64) ** 2).sum(axis=1) * scale_q ** 2
    squares_c = (small_c.astype(np.float64) ** 2).sum(axis=1) * scale_c ** 2
    near = np.sqrt(np.maximum(squares_q[:, None] + squares_c - 2 * scale_q * scale_c * products, 0))
    error = (error_q[:, None] + error_c) * (1 + 1e-9) + 1e-6 * (1 + near)
    own = query_ids[:, None] == ids
    most = np.where(own, np.inf, near + error)
    bound = np.partition(most, count - 1, axis=1)[:, count - 1] if len(ids) > count else np.full(len(queries), np.inf)
    maybe = (near - error <= bound[:, None]) & ~own
    for row, query in enumerate(query_ids.tolist()):
        at = np.flatnonzero(maybe[row])
        distance = np.sqrt(((candidates[at] - queries[row]) ** 2).sum(axis=1))
        for score, vec_id in heapq.nsmallest(count, zip(distance.tolist(), ids[at].tolist(), strict=True)):
            yield query, vec_id, score


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``count`` nearest rows of ``vectors``.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id. Rows with the query's own id are left out. Vectors that are
    null, zero or have null or non-finite components take no part, nor do rows
    without an id; vectors are compared with others of their length only.

    The result is exact. Tiles hold about ``TILE`` vectors; query tiles are
    broadcast if the planner finds them small enough and shuffled otherwise.
    """
    def tiles(table: DataFrame) -> DataFrame:
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, matrix in by_width(batch.column(1)):
                    ids = batch.column(0).to_numpy()[rows]
                    for start in range(0, len(rows), TILE):
                        yield pa.RecordBatch.from_pydict({
                            "width": pa.array([matrix.shape[1]], pa.int32()),
                            "ids": [ids[start:start + TILE].tobytes()],
                            "matrix": [matrix[start:start + TILE].tobytes()]})

        return (table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                .where(F.col("id").isNotNull() & usable("vector"))
                .mapInArrow(pack, "width int, ids binary, matrix binary"))

    asked = stored(tiles(queries.repartition(max(1, queries.count() // TILE))), "queries")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, ids, matrix, query_ids, query_matrix in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = list(nearest_in_tile(
                    np.frombuffer(query_ids, np.int64), np.frombuffer(query_matrix).reshape(-1, width),
                    np.frombuffer(ids, np.int64), np.frombuffer(matrix).reshape(-1, width), count))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (tiles(vectors).join(asked.withColumnsRenamed({"ids": "query_ids", "matrix": "query_matrix"}), "width")
            .select("width", "ids", "matrix", "query_ids", "query_matrix")
            .mapInArrow(compare, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
