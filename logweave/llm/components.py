"""Connected components of a link table, by repeated star contraction.

Each pass points the larger neighbours of every node to its smallest one,
then does the same for the smaller neighbours, so paths shrink to stars in a
number of passes that grows with the logarithm of their length.  Only links
are moved, each pass ends in a checkpoint in the shared folder, and nothing
but a count and a checksum reaches the Spark driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.workspace import checkpoint


def _to_smallest(links: DataFrame, chosen: Column) -> DataFrame:
    """Join each node's smallest neighbour (or itself) to its links; keep the ``chosen`` ones, pointed there."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a").where(chosen)


def components(links: DataFrame) -> DataFrame:
    """Component of every linked node: rows (node, component), where component is its smallest node.

    ``links`` has two columns of one ordered type.  Links may repeat and run
    in either direction.  Rows with a null, or that link a node to itself,
    are no links, and a node without links is not listed.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b))
    links = checkpoint(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _to_smallest(large, F.lit(True))
        links = checkpoint(
            small.where("b != least")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(small.select("a", F.col("least").alias("b")))
            .where("a != b")
            .distinct()
        )
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
