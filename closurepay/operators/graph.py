"""Connected components of the street network formed by closures that span two
streets.

Label propagation with pointer jumping, entirely in DataFrames:

* every vertex starts labelled with its own name;
* each round, a vertex takes the smallest label among itself and its
  neighbours (a join of the edge list with the labels, then ``min`` per vertex,
  combined map-side), and then jumps to its label's label;
* the loop ends when no label changes, which a one-row count decides.

Each round's labels are checkpointed to the shared folder, so lineage stays
short and a lost executor recomputes one round, not the whole history. A
street with a huge number of edges is handled by adaptive skew-join splitting;
no vertex's neighbourhood is ever collected into one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closurepay.session import shared_dir


def connected_components(vertices: DataFrame, edges: DataFrame, vertex: str = "v") -> DataFrame:
    """(v, component): the smallest vertex value in each vertex's component.

    ``vertices`` has column ``v``; ``edges`` has ``src`` and ``dst`` (either
    direction; repeats and self-loops are fine).
    """
    spark = vertices.sparkSession
    shared_dir(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    adj = both.filter(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = vertices.select(F.col(vertex).alias("v")).distinct() \
        .withColumn("c", F.col("v")).checkpoint()
    while True:
        offers = adj.join(labels, adj["src"] == labels["v"]).select(F.col("dst").alias("v"), "c")
        spread = labels.unionByName(offers).groupBy("v").agg(F.min("c").alias("c"))
        hop = spread.alias("a").join(spread.alias("b"), F.col("a.c") == F.col("b.v"), "left").select(
            F.col("a.v").alias("v"), F.least(F.col("a.c"), F.coalesce(F.col("b.c"), F.col("a.c"))).alias("c"))
        new_labels = hop.checkpoint()
        changed = new_labels.join(labels.withColumnRenamed("c", "old"), "v") \
            .filter(F.col("c") != F.col("old")).limit(1).count()
        labels = new_labels
        if changed == 0:
            return labels
