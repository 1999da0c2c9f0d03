"""Date bounds and weekly or monthly date spines for each dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, posexplode

from trendlens.functions.dates import Unit, period_end, period_starts


def date_bounds(df: DataFrame) -> DataFrame:
    """Return the ``first_day`` and ``last_day`` of each dataset with at least one non-null ``day``."""
    bounds = df.groupBy("dataset").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    return bounds.filter(col("first_day").isNotNull())


def period_spine(bounds: DataFrame, unit: Unit, period_col: str) -> DataFrame:
    """Return one row per week or month within each dataset's :func:`date_bounds`, including empty periods.

    ``period_col`` holds the period's first calendar day and ``period_no`` starts at 1. ``start_date`` and
    ``end_date`` are inclusive and clipped to the dataset's bounds.
    """
    starts = posexplode(period_starts("first_day", "last_day", unit)).alias(
        "_index", period_col
    )
    return bounds.select("*", starts).select(
        "dataset",
        period_col,
        (col("_index") + 1).cast("long").alias("period_no"),
        greatest(period_col, "first_day").alias("start_date"),
        least(period_end(period_col, unit), col("last_day")).alias("end_date"),
    )
