"""Cluster vectors around centroids, in whole numbers and Spark functions only.

Components become integers, so sums are exact and every run gives the same
clusters, however the rows are spread. In each round zip_with and aggregate give
the squared distance of a vector to each centroid, which stand in the plan as
literal arrays; the least (distance, number) pair is its cluster. One sum for
each component and cluster then moves the centroids. Only these sums come to the
Spark driver: clusters times components, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import Scratch, read

SIZE = 64  # components of a vector
SCALE = 256  # steps between two whole numbers
CLUSTERS = 40
ROUNDS = 5
SEED = 2


def whole_vectors(vectors: DataFrame, size: int = SIZE, scale: int = SCALE) -> DataFrame:
    """vec_id and v (array of long) of the usable rows of vectors (vec_id, embedding)."""
    limit = math.isqrt(2**62 // size) / (2 * scale)  # keeps squared distances within a long
    value = F.col("embedding").cast("array<double>")
    usable = (F.size(value) == size) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    return vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(value, lambda x: F.floor(x * scale)).alias("v"))


def first_centroids(whole: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return [list(r.v) for r in whole.orderBy(order, "v").limit(clusters).collect()]


def nearest(centroids: list[list[int]]) -> Column:
    """Struct of distance and cluster: the least squared distance of v to a centroid, of equal ones the first."""
    literals = F.expr("array(" + ",".join("array(" + ",".join(f"{x}L" for x in c) + ")" for c in centroids) + ")")

    def distance(centroid: Column) -> Column:
        return F.aggregate(F.zip_with("v", centroid, lambda x, y: (x - y) * (x - y)), F.lit(0).cast("long"), lambda total, x: total + x)

    return F.array_min(F.transform(literals, lambda centroid, k: F.struct(distance(centroid).alias("distance"), k.alias("cluster"))))


def moved(whole: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the mean, rounded down, of the vectors nearest to it; one without vectors stays."""
    sums = [F.sum(F.col("v")[k]).alias(f"s{k}") for k in range(len(centroids[0]))]
    found = whole.select(nearest(centroids)["cluster"].alias("cluster"), "v").groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect()
    out = list(centroids)
    for cluster, n, *totals in found:
        out[cluster] = [total // n for total in totals]
    return out


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED, size: int = SIZE, scale: int = SCALE
) -> tuple[DataFrame, list[list[int]]]:
    """(vec_id, cluster, distance) of every usable row of vectors (vec_id, embedding), and the centroids.

    Left out are vectors of another size and those with a null, non-finite or
    huge component (about 500,000 for 64 components, where a squared distance no
    longer fits a long). With fewer usable vectors than clusters, each starts one.
    Repeated rows each return a row; a null vec_id counts as an empty text when
    the first centroids are chosen. Other columns are ignored. Without usable
    vectors there are no rows and no centroids.
    """
    whole = Scratch(vectors.sparkSession, "centroids").write(whole_vectors(vectors, size, scale), "vectors")
    centroids = first_centroids(whole, clusters, seed)
    if not centroids:
        return whole.selectExpr("vec_id", "0 AS cluster", "0L AS distance"), []
    for _ in range(rounds):
        centroids = moved(whole, centroids)
    return whole.select("vec_id", nearest(centroids).alias("near")).select("vec_id", "near.cluster", "near.distance"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of all embeddings, with each one's spread and a digest of its centroid.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances added up over the cluster and over all; null if beyond a long) and
    centroid_sha256, of the centroid's comma-joined components.
    """
    found, centroids = cluster_vectors(read(spark, data_dir, "embeddings"))
    found = Scratch(spark, "clusters").write(found, "nearest")
    sums = {cluster: int(total) for cluster, total in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)"))).collect()}

    def as_long(total: int) -> int | None:
        return total if total < 2**63 else None

    rows = [
        (k, as_long(sums[k]), as_long(sum(sums.values())), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for k in sums
    ]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
