"""Connected components of an edge table, as iterated DataFrame joins.

Each round every vertex takes the smallest label among itself and its
neighbours, then jumps to the label of its label (pointer jumping), which
shortens long chains geometrically. Labels only ever decrease, so the loop
stops when a round changes nothing. Each round's labels are written with a
reliable ``checkpoint()`` below ``spark.checkpoint.dir``: the lineage stays
one round long and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import shared_dir


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """id, component: ``component`` is the smallest vertex id of the vertex's component.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst``
    (undirected; self loops and repeats are harmless). Edge ends missing from
    ``vertices`` are added as vertices.
    """
    spark = vertices.sparkSession
    shared_dir(spark)  # fail early when no shared checkpoint folder is configured
    both = (edges.select("src", "dst")
                 .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                 .where(F.col("src") != F.col("dst"))
                 .distinct()
                 .checkpoint())
    ids = (vertices.select("id")
                   .unionByName(both.select(F.col("src").alias("id")))
                   .distinct())
    labels = ids.select("id", F.col("id").alias("component")).checkpoint()
    while True:
        from_neighbours = (both.join(labels.withColumnRenamed("id", "src"), "src")
                               .select(F.col("dst").alias("id"), "component"))
        smallest = (labels.unionByName(from_neighbours)
                          .groupBy("id").agg(F.min("component").alias("component")))
        target = smallest.select(F.col("id").alias("component"), F.col("component").alias("jumped"))
        jumped = (smallest.join(target, "component", "left")
                          .select("id", F.coalesce("jumped", "component").alias("component"))
                          .checkpoint())
        changed = (jumped.join(labels.withColumnRenamed("component", "before"), "id")
                         .where(F.col("component") != F.col("before"))
                         .limit(1).count())
        labels = jumped
        if changed == 0:
            return labels
