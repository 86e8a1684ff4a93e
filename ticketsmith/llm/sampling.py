"""Bounded samples of labelled rows for fitting small classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, id_col: str, label_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class, chosen by a hash of the id.

    Null ids and labels are left out and a repeated id counts once, with its
    smallest label.  The choice depends only on the ids and the class sizes.
    """
    known = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(id_col).agg(F.min(label_col).alias(label_col)))
    sizes = known.groupBy(label_col).agg(F.count("*").alias("__n"))
    share = F.pmod(F.xxhash64(F.lit(17), F.col(id_col).cast("string")), F.lit(1_000_000)) / 1_000_000
    return (known.join(F.broadcast(sizes), label_col)
            .where(share * F.col("__n") < per_class).select(id_col, label_col))
