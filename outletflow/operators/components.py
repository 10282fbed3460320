"""Connected components of an undirected graph by minimum-label propagation.

Every node starts with its own key as label.  Each round a node takes the
smallest label among itself and its neighbours, then jumps to its label's
label (pointer jumping halves chain lengths).  Rounds repeat until no label
changes, so the result is exact whatever the graph's diameter.  The label
table is written every round, which keeps plans short and a lost executor
cheap; its folder is the session's ``spark.checkpoint.dir`` unless one is
passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..llm.scratch import written


def ensure_checkpoint_dir(df: DataFrame, checkpoint_dir: str | None) -> None:
    """Use the session's checkpoint folder; fall back to ``checkpoint_dir`` only when none is set."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is not None:
        return
    configured = df.sparkSession.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir (a folder shared by the cluster) or pass checkpoint_dir")
    sc.setCheckpointDir(configured)


def connected_components(nodes: DataFrame, edges: DataFrame, checkpoint_dir: str | None = None) -> DataFrame:
    """``nodes(node)`` and ``edges(src, dst)`` -> ``(node, component)`` with component = smallest node key."""
    ensure_checkpoint_dir(nodes, checkpoint_dir)
    und = (
        edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
        .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .distinct()
    )
    und = written(und)
    labels = nodes.select("node").distinct().select("node", F.col("node").alias("label"))
    labels = written(labels)
    while True:
        # Sort-merge joins, as the driver would have to hold every round's broadcast tables.
        near = und.join(labels.select(F.col("node").alias("b"), "label").hint("merge"), on="b").select(
            F.col("a").alias("node"), "label", F.lit(False).alias("own"), F.lit(None).cast(labels.schema["label"].dataType).alias("before")
        )
        own = labels.select("node", "label", F.lit(True).alias("own"), F.col("label").alias("before"))
        stepped = near.unionByName(own).groupBy("node").agg(F.min("label").alias("label"), F.max("own").alias("own"), F.max("before").alias("before"))
        ahead = labels.select(F.col("node").alias("label"), F.col("label").alias("ll")).hint("merge")
        jumped = stepped.where("own").join(ahead, on="label", how="left").select("node", F.least("label", "ll").alias("label"), "before")
        # Tables, as a checkpoint would hand on what the optimizer knows of its columns, which grows from round to round.
        labels = written(jumped.select("node", "label", (F.col("label") < F.col("before")).alias("changed")))
        if labels.where("changed").isEmpty():
            break
    return labels.select("node", F.col("label").alias("component"))
