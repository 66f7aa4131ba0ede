"""Clusters: connected components of linked records, and the cluster report.

Components use the large-star / small-star iteration of Kiveris et al.
(2014): every round is two shuffles on the edge list, the number of rounds
grows with the logarithm of the component diameter, and no component is ever
gathered into one task. Per-node minima are map-side combined aggregates
joined back, so a hub node with millions of edges is split by adaptive skew
handling rather than sorted in one window partition. Lineage is cut with
reliable checkpoints in the shared checkpoint folder, which survive the loss
of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinseek.session import checkpoint_dir


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("src", "dst") % F.lit(1 << 40)).alias("h")).collect()[0]
    return int(row["n"]), int(row["h"] or 0)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    mins = both.groupBy("src").agg(F.min("dst").alias("m"))
    lab = both.join(mins, "src").withColumn("m", F.least("m", "src"))
    # No distinct here: small-star groups by node and deduplicates its own output.
    return lab.where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")) \
        .where(F.col("src") != F.col("dst"))
    mins = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    lab = oriented.join(mins, "src").withColumn("m", F.least("m", "src"))
    moved = lab.select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = mins.select("src", F.least("m", "src").alias("dst"))
    return moved.union(own).where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Label every node on an edge with the smallest node of its component.

    ``edges`` holds undirected edges between comparable ids (strings compare
    in binary order). Returns ``(node, component)``.
    """
    checkpoint_dir(edges.sparkSession)
    current = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")) \
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    current = current.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    current = current.checkpoint()
    previous = _fingerprint(current)
    while True:
        current = _small_star(_large_star(current)).checkpoint()
        now = _fingerprint(current)
        if now == previous:
            break
        previous = now
    # After convergence every edge points from a node to its component's minimum.
    labels = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    return labels.union(roots).groupBy("node").agg(F.min("component").alias("component"))


def attach_clusters(records: DataFrame, components: DataFrame, id_col: str = "unique_id",
                    singleton_prefix: str = "singleton_") -> DataFrame:
    """Every record with ``cluster_id``: its component, or prefix + id when it is on no edge."""
    comp = components.select(F.col("node").alias(id_col), F.col("component").cast("string").alias("_component"))
    joined = records.join(comp, id_col, "left")
    cluster = F.coalesce(F.col("_component"), F.concat(F.lit(singleton_prefix), F.col(id_col).cast("string")))
    return joined.withColumn("cluster_id", cluster).drop("_component")


def report(records: DataFrame, components: DataFrame, columns: list[str], id_col: str = "unique_id") -> DataFrame:
    """Report layout: cluster_id, the record columns, partition_group = cluster_id."""
    with_c = attach_clusters(records, components, id_col)
    return with_c.select("cluster_id", *columns, F.col("cluster_id").alias("partition_group"))


def pairs_in_groups(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Count unordered pairs of rows sharing all ``group_cols`` (non-null): Σ n(n-1)/2.

    Pairs are counted, never built, so a huge group costs one aggregate row.
    """
    filled = df
    for c in group_cols:
        filled = filled.where(F.col(c).isNotNull())
    sizes = filled.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    return sizes.agg(F.expr("coalesce(sum(_n * (_n - 1) div 2), 0L)").alias("pairs"))


def size_profile(report_df: DataFrame) -> DataFrame:
    """Number of clusters and records per cluster size."""
    sizes = report_df.groupBy("cluster_id").agg(F.count(F.lit(1)).cast("int").alias("cluster_size"))
    return sizes.groupBy("cluster_size").agg(F.count(F.lit(1)).alias("clusters")) \
        .withColumn("records", F.col("cluster_size").cast("long") * F.col("clusters"))
