"""Near-duplicate vectors by exact cosine, compared in tiles of PCA-ordered dimensions.

1. Equal vectors form one class, so a vector that occurs a million times is one row.
2. The principal axes of all vectors put the dimensions that tell most first.
   Vectors whose cosine reaches the threshold lie close together on every axis,
   so they are cut into strips along the first one, and only a strip and its
   neighbours are compared.
3. Strips are cut into packs of bounded size, whatever the size of a strip, and
   each pair of packs goes to one task, which compares them tile by tile. A tile
   adds up products of the leading dimensions. What the rest can add is bounded
   by the lengths of the remaining parts, so rows and columns that can't reach
   the threshold any more drop out early.
4. A tile returns sums and one link for each member, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.components import components
from cohortkit.llm.tables import Scratch, read

COSINE = 0.9
TILE = 4096  # vectors on each side of a tile
PACK_BYTES = 8 << 20  # of vectors in a pack, about; larger packs are sent to fewer tasks
LEADING = 16  # dimensions between two looks at the bound
SLACK = 1e-9  # for rounding in bounds; links themselves are checked on the vectors as given


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / largest
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _padded(lists: pd.Series, size: int) -> np.ndarray:
    out = np.zeros((len(lists), size))
    for k, x in enumerate(lists):
        out[k, : len(x)] = x
    return out


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Orthonormal axes as columns, from size * size sums over all unit vectors."""

    def moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for frame in frames:
            x = _unit(_padded(frame.v, size))
            total += x.T @ x
        yield pd.DataFrame({"cell": np.arange(size * size), "value": total.ravel()})

    sums = vectors.select("v").mapInPandas(moments, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(size * size)
    found = sums.toPandas()
    total[found.cell.to_numpy(np.int64)] = found.value
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1]


def linked(a: np.ndarray, b: np.ndarray, axes: np.ndarray, cosine: float = COSINE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of a and of b (unit vectors) that may have links, and which of those pairs do."""
    x, y = a @ axes, b @ axes
    rows, columns = np.arange(len(x)), np.arange(len(y))
    rest_x, rest_y = (np.sqrt(np.maximum(np.cumsum((z * z)[:, ::-1], axis=1)[:, ::-1], 0)) for z in (x, y))
    total = np.zeros((len(x), len(y)))
    size = x.shape[1]
    for k in range(0, size, LEADING):
        to = min(k + LEADING, size)
        total += x[rows, k:to] @ y[columns, k:to].T
        if to == size or not len(rows) or not len(columns):
            break
        able = total + rest_x[rows, to][:, None] * rest_y[columns, to] >= cosine - SLACK
        keep_rows, keep_columns = able.any(axis=1), able.any(axis=0)
        rows, columns, total = rows[keep_rows], columns[keep_columns], total[keep_rows][:, keep_columns]
    near = total >= cosine - SLACK
    for i, j in np.argwhere(near & (total < cosine + SLACK)):
        near[i, j] = a[rows[i]] @ b[columns[j]] >= cosine
    return rows, columns, near


def _pack(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(frame.v.to_numpy())
    return pd.DataFrame(
        {
            "strip": [key[0]],
            "pack": [key[1]],
            "ids": [frame.id.to_numpy(np.int64).tobytes()],
            "copies": [frame.copies.to_numpy(np.int64).tobytes()],
            "vectors": [vectors.astype(np.float64).tobytes()],
        }
    )


@dataclass
class Pack:
    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray

    def tiles(self, size: int) -> list[Pack]:
        cuts = [slice(k, k + size) for k in range(0, len(self.ids), size)]
        return [Pack(self.ids[c], self.copies[c], self.vectors[c]) for c in cuts]


def _compare_tile(a: Pack, b: Pack, axes: np.ndarray, cosine: float) -> tuple[np.ndarray, ...]:
    """ids with their numbers of links, and members with the smallest id that links within the tile lead to."""
    rows, columns, near = linked(a.vectors, b.vectors, axes, cosine)
    a_ids, b_ids = a.ids[rows], b.ids[columns]
    if a is b:
        near &= a_ids[:, None] != b_ids
        ids, counts = a_ids, near @ b.copies[columns]
    else:
        ids, counts = np.concatenate([a_ids, b_ids]), np.concatenate([near @ b.copies[columns], a.copies[rows] @ near])
    x, y, none = a_ids.copy(), b_ids.copy(), np.iinfo(np.int64).max
    while near.any():
        new_x = np.minimum(x, np.where(near, y, none).min(axis=1))
        new_y = np.minimum(y, np.where(near, new_x[:, None], none).min(axis=0))
        if (new_x == x).all() and (new_y == y).all():
            break
        x, y = new_x, new_y
    ends, least = np.concatenate([a_ids, b_ids]), np.concatenate([x, y])
    return ids[counts > 0], counts[counts > 0], ends[ends != least], least[ends != least]


def _compare(axes: np.ndarray, cosine: float, tile: int):
    """For a pair of packs: (id, links, null) for sums, (id, 0, other) for links of members within a tile."""

    def run(table: pa.Table) -> pa.Table:
        packs = []
        for row in table.select(["ids", "copies", "vectors"]).to_pylist():
            ids, copies = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["copies"], np.int64)
            packs.append(Pack(ids, copies, np.frombuffer(row["vectors"]).reshape(len(ids), -1)).tiles(tile))
        own = len(packs) == 1
        pairs = ((a, b) for k, a in enumerate(packs[0]) for b in packs[-1][k if own else 0 :])
        found = [_compare_tile(a, b, axes, cosine) for a, b in pairs]
        ids, counts, ends, least = (np.concatenate(part) for part in zip(*found))
        ids, place = np.unique(ids, return_inverse=True)
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, place, counts)
        return pa.table(
            {
                "id": np.concatenate([ids, ends]),
                "links": np.concatenate([links, np.zeros(len(ends), np.int64)]),
                "other": pa.concat_arrays([pa.nulls(len(ids), pa.int64()), pa.array(least)]),
            }
        )

    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of vectors (vec_id, embedding).

    Null, empty and zero vectors and those with null or non-finite components
    link with nothing. Of vectors of different lengths the shorter count as
    filled up with zeros. Repeated rows count as vectors of their own, linked
    with each other. Rows without vec_id take part, but name no component.
    Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "vector_dups")
    value = F.col("embedding").cast("array<double>")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(usable, F.transform(value, lambda x: x + 0.0)).alias("v"))
    rows = rows.withColumn("id", F.when(F.col("v").isNotNull(), F.xxhash64("v")))
    classes = rows.where("v IS NOT NULL").groupBy("id", "v").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    classes = scratch.write(classes, "classes")
    size = classes.agg(F.max(F.size("v"))).first()[0] or 1
    axes = principal_axes(classes, size)
    # Cosine c means a distance of sqrt(2 - 2c) between unit vectors, on any axis at most.
    width = float(np.sqrt(2 - 2 * cosine)) + SLACK

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            unit = _unit(_padded(frame.v, size))
            strip = np.floor(unit @ axes[:, 0] / width).astype(np.int64)
            yield pd.DataFrame({"id": frame.id, "copies": frame.copies, "strip": strip, "v": list(unit)})

    strips = scratch.write(classes.select("id", "copies", "v").mapInPandas(cut, "id long, copies long, strip long, v array<double>"), "strips")
    # A row for each strip: 2 / width + 2 at most, however many vectors there are.
    in_pack = max(PACK_BYTES // (8 * size), 1)
    parts = scratch.write(strips.groupBy("strip").agg(F.ceil(F.count("*") / in_pack).alias("parts")), "parts")
    numbered = strips.join(F.broadcast(parts), "strip").withColumn("pack", F.pmod(F.xxhash64("id"), "parts"))
    packs = numbered.groupBy("strip", "pack").applyInPandas(_pack, "strip long, pack long, ids binary, copies binary, vectors binary")
    around = parts
    for name, step in (("before", 1), ("after", -1)):
        around = around.join(F.broadcast(parts.select((F.col("strip") + step).alias("strip"), F.col("parts").alias(name))), "strip", "left")
    # Each pack goes to its pairs with all packs of its own strip and of both neighbours.
    pairs = F.expr(
        """concat(
            transform(sequence(0L, parts - 1), j -> struct(strip AS s, least(pack, j) AS i, strip AS t, greatest(pack, j) AS j)),
            if(after IS NULL, array(), transform(sequence(0L, after - 1), j -> struct(strip AS s, pack AS i, strip + 1 AS t, j AS j))),
            if(before IS NULL, array(), transform(sequence(0L, before - 1), j -> struct(strip - 1 AS s, j AS i, strip AS t, pack AS j))))"""
    )
    sent = packs.join(F.broadcast(around), "strip").select("ids", "copies", "vectors", F.explode(pairs).alias("pair"))
    found = sent.groupBy("pair").applyInArrow(_compare(axes, cosine, TILE), "id long, links long, other long")
    found = scratch.write(found, "links")
    groups = components(found.where("other IS NOT NULL").select(F.col("id").alias("a"), F.col("other").alias("b")), scratch)
    named = classes.select("id", "copies", "least").join(groups.withColumnRenamed("node", "id"), "id", "left")
    named = named.withColumn("component", F.coalesce("component", "id"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    links = found.where("links > 0").groupBy("id").agg(F.sum("links").alias("links"))
    named = named.join(least, "component").join(links, "id", "left")
    named = named.select("id", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = rows.select("vec_id", "id").join(named, "id", "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"))
