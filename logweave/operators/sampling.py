"""Random samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_fraction(df: DataFrame, p: float = 0.5, seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``p`` (Bernoulli, no replacement)."""
    return df.sample(withReplacement=False, fraction=p, seed=seed)


def sample_n(df: DataFrame, n: int = 3, seed: int | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn uniformly without replacement.

    Every row gets an independent uniform key and the ``n`` smallest keys
    win; Spark keeps only ``n`` candidates per task before the final merge.
    """
    key = F.rand(seed) if seed is not None else F.rand()
    return df.withColumn("_key", key).orderBy("_key").limit(n).drop("_key")
