"""Connected components of links, by spreading and following smallest labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (a, b); label is the smallest node it can reach.

    Each round takes the smallest label of all neighbours and then the label's
    own label, so chains shrink geometrically. Labels only ever fall: an equal
    sum means that nothing changed. Each round is checkpointed.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")).checkpoint()
    total = None
    while True:
        found = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if found == total:
            return labels
        total = found
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        spread = labels.join(near, F.col("node") == F.col("a")).select("node", F.least("label", "near").alias("label"))
        heads = spread.select(F.col("node").alias("head"), F.col("label").alias("head_label"))
        labels = spread.join(heads, F.col("label") == F.col("head")).select("node", F.col("head_label").alias("label")).checkpoint()
