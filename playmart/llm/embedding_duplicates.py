"""Near-duplicate vectors by cosine, found through spherical-cap filters.

A filter is a direction; it holds the vectors that lean towards it. Filters
are all combinations of a few directions for each quarter of the components,
so the ones a vector leans to most are listed without scoring all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.components import connected_components
from playmart.llm.storage import stored
from playmart.llm.vectors import by_width, usable

DIRECTIONS = 16


def cap_filters(vectors: np.ndarray, slack: float) -> list[np.ndarray]:
    """For each unit vector, the filters scoring within ``slack`` of its best, best first."""
    rows, width = vectors.shape
    block = -(-width // 4)
    vectors = np.pad(vectors, ((0, 0), (0, 4 * block - width))).reshape(rows, 4, block)
    codes = np.random.default_rng(block).standard_normal((4, block, DIRECTIONS))
    codes /= 2 * np.linalg.norm(codes, axis=1, keepdims=True)
    scores = np.einsum("rkb,kbd->rkd", vectors, codes)
    left = (scores[:, 0, :, None] + scores[:, 1, None, :]).reshape(rows, -1)
    right = (scores[:, 2, :, None] + scores[:, 3, None, :]).reshape(rows, -1)
    order = np.argsort(-right, axis=1)
    falling = np.take_along_axis(right, order, axis=1)
    found = []
    for row in range(rows):
        best = left[row].max() + falling[row, 0]
        first = np.flatnonzero(left[row] >= best - slack - falling[row, 0])
        first = first[np.argsort(-left[row, first])]
        counts = np.searchsorted(-falling[row], left[row, first] - best + slack, "right").clip(1)
        second = np.concatenate([order[row, :count] for count in counts.tolist()])
        found.append((np.repeat(first, counts) * right.shape[1] + second).astype(np.int32))
    return found


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row.

    Vectors of one label and length are linked when their cosine, in double
    precision, is at least ``cosine``. ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest id reachable by links.
    Rows with a null label, or a vector that is null, zero or has null or
    non-finite components, are linked with nothing.

    Equal vectors are counted once with their number. Every vector is stored
    under its best filter and looks into all filters nearly as good. Of two
    similar vectors, one looks into the other's best filter unless their
    scores there differ by over four standard deviations, so fewer than one
    pair in ten thousand is missed. Each pair found is decided exactly.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    classes = stored(rows.where(usable("vector") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
                     .groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    distance = math.sqrt(2 - 2 * cosine)

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, matrix in by_width(batch.column(2)):
                matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                width = matrix.shape[1]
                for start in range(0, len(at), 1000):
                    part = pa.array(at[start:start + 1000])
                    listed = cap_filters(matrix[start:start + 1000], distance * min(1.0, 4 / math.sqrt(width)))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(part), batch.column(1).take(part),
                         pa.array([width] * len(part), pa.int32()), pa.array(listed, pa.list_(pa.int32()))],
                        ["id", "label", "width", "filters"])

    label_type = rows.schema["label"].dataType.simpleString()
    listed = classes.select("id", "label", "vector").mapInArrow(
        filters, f"id long, label {label_type}, width int, filters array<int>")
    kept = listed.select("label", "width", F.col("filters")[0].alias("filter"), F.col("id").alias("kept_id"))
    looked = listed.select("label", "width", F.explode("filters").alias("filter"), "id")
    pairs = (looked.join(kept, ["label", "width", "filter"]).where("id != kept_id")
             .select(F.least("id", "kept_id").alias("a"), F.greatest("id", "kept_id").alias("b")).distinct())

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, left in by_width(batch.column(2)):
                rows = pa.array(at)
                right = batch.column(3).take(rows).flatten().to_numpy().reshape(left.shape)
                score = np.einsum("ij,ij->i", left, right) / np.sqrt(
                    np.einsum("ij,ij->i", left, left) * np.einsum("ij,ij->i", right, right))
                yield batch.select([0, 1]).take(rows.filter(pa.array(score >= cosine)))

    links = stored(pairs.join(classes.select(F.col("id").alias("a"), F.col("vector").alias("left")), "a")
                   .join(classes.select(F.col("id").alias("b"), F.col("vector").alias("right")), "b")
                   .select("a", "b", "left", "right").mapInArrow(decide, "a long, b long"), "links")
    copies = classes.select(F.col("id").alias("b"), "copies")
    linked = (links.union(links.select("b", "a")).join(copies, "b")
              .groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("others")))
    placed = (classes.join(linked, "id", "left")
              .join(connected_components(links).withColumnRenamed("node", "id"), "id", "left")
              .select("label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    alone = F.col("vec_id").isNull() | F.col("component_id").isNull()
    return (rows.join(placed, ["label", "vector"], "left")
            .select("vec_id", F.when(alone, F.lit(0)).otherwise(F.col("n_links")).cast("long").alias("n_links"),
                    F.when(alone, F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
