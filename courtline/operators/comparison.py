"""Compare two tables of player lines by content, whatever their order and files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpaired_lines(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct lines with the numbers ``n_before`` and ``n_after`` of equal ones in each table."""
    columns = before.columns
    both = (before.withColumns({"n_before": F.lit(1), "n_after": F.lit(0)})
            .unionByName(after.select(*columns).withColumns({"n_before": F.lit(0), "n_after": F.lit(1)})))
    return both.groupBy(*columns).agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))


def compared_by_season(counted: DataFrame) -> DataFrame:
    """Lines per season of each table, and those without an equal partner in the other one."""
    surplus = F.col("n_before") - F.col("n_after")
    return counted.groupBy("season").agg(
        F.sum("n_before").alias("lines_before"), F.sum("n_after").alias("lines_after"),
        F.sum(F.greatest(surplus, F.lit(0))).alias("only_before"), F.sum(F.greatest(-surplus, F.lit(0))).alias("only_after"))


def without_partner(counted: DataFrame) -> DataFrame:
    """The lines left over, once for each surplus copy, with the ``table`` they come from."""
    surplus = F.col("n_before") - F.col("n_after")
    return (counted.where(surplus != 0)
            .withColumn("table", F.explode(F.array_repeat(F.when(surplus > 0, "before").otherwise("after"), F.abs(surplus).cast("int"))))
            .drop("n_before", "n_after"))
