"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.storage import materialize

SALTS = 16


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Least node id of each node's component: columns ``node`` and ``label``.

    ``edges`` holds (src, dst) in both directions; ``nodes`` holds ``node``.
    Each round takes the least label among a node and its neighbours, then
    replaces every label by its own label's label, until nothing changes.
    Every round is written to the shared folder, so lineage stays short and a
    lost executor recomputes one round only.  The labels' labels are few rows,
    copied once for each salt, so the members of one giant component look
    theirs up in many tasks.
    """
    links = materialize(edges.select("src", "dst").unionByName(
        nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"))), "component_links")
    labels = nodes.select("node", F.col("node").alias("label"))
    while True:
        step = (links.join(labels.withColumnRenamed("node", "dst"), "dst")
                .groupBy(F.col("src").alias("node")).agg(F.min("label").alias("label")))
        step = materialize(step, "component_steps")
        roots = (step.select(F.col("label").alias("node")).distinct().join(step, "node")
                 .filter(F.col("label") != F.col("node"))
                 .select(F.col("node").alias("label"), F.col("label").alias("root"),
                         F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
        new = materialize(step.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(SALTS)).cast("int"))
                          .join(roots, ["label", "salt"], "left")
                          .select("node", F.coalesce("root", "label").alias("label")), "component_labels")
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").filter(F.col("label") != F.col("old"))
        if changed.isEmpty():
            return new
        labels = new
