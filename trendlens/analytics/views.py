"""View growth analytics: daily gains, weekly growth, outliers and per-category growth curves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    explode,
    first,
    lag,
    log,
    max_by,
    min_by,
    monotonically_increasing_id,
    sqrt,
)

from trendlens.functions.dates import week_start
from trendlens.operators.expansion import many_to_many_join
from trendlens.operators.extremes import least_row
from trendlens.operators.growth import VIDEO_WEEK_KEYS
from trendlens.operators.keys import order_by_cardinality
from trendlens.operators.quantiles import lower_medians
from trendlens.operators.skew import lookup_join
from trendlens.operators.videos import (
    VIDEO_DAY_KEYS,
    filter_keyed_snapshots,
    video_days,
    video_timeline_window,
)
from trendlens.scratch import materialize


def compute_daily_gains(snapshots: DataFrame) -> DataFrame:
    """Convert cumulative views to the gain since a video's previous trending day, regardless of the gap."""
    gain = col("views") - lag("views").over(video_timeline_window())
    return (
        video_days(snapshots.dropna(subset="views"))
        .withColumns(
            {"previous_day": lag("day").over(video_timeline_window()), "gain": gain}
        )
        .withColumn("gain_per_day", col("gain") / datediff("day", "previous_day"))
        .withColumn("fell", col("gain") < 0)
    )


def get_weekly_growth_pairs(snapshots: DataFrame) -> DataFrame:
    """Pair each first-day row with each last-day row per video and week. These pairs underlie the weekly reports."""
    keyed_snapshots = filter_keyed_snapshots(snapshots).select(
        *VIDEO_DAY_KEYS, "category_id", "views"
    )
    week_bounds = materialize(
        keyed_snapshots.groupBy(*VIDEO_DAY_KEYS)
        .count()
        .groupBy("dataset", week_start("day").alias("week_start"), "video_id")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            min_by("count", "day").alias("first_rows"),
            max_by("count", "day").alias("last_rows"),
        )
        .filter(col("first_day") < col("last_day"))
        .withColumn("day", explode(array("first_day", "last_day")))
    )
    # A unique id lets exact duplicate rows be distributed across different join buckets.
    boundary_rows = materialize(
        lookup_join(keyed_snapshots, week_bounds, VIDEO_DAY_KEYS).withColumn(
            "id", monotonically_increasing_id()
        )
    )

    def select_boundary(boundary: str, *columns: str) -> DataFrame:
        prefixed_cols = [
            col(name).alias(f"{boundary}_{name}") for name in ("id", "views")
        ]
        day_rows = boundary_rows.filter(col("day") == col(f"{boundary}_day"))
        return day_rows.select(
            *VIDEO_WEEK_KEYS,
            "first_rows",
            "last_rows",
            f"{boundary}_day",
            *prefixed_cols,
            *columns,
        )

    pairs = many_to_many_join(
        select_boundary("first"),
        select_boundary("last", "category_id"),
        VIDEO_WEEK_KEYS,
        "first_rows",
        "last_rows",
    )
    growth = col("last_views") - col("first_views")
    return pairs.select(
        *VIDEO_WEEK_KEYS,
        "first_day",
        "last_day",
        "category_id",
        "first_views",
        "last_views",
        growth.alias("growth"),
    )


def find_gain_outliers(
    snapshots: DataFrame, mad_threshold: float = 6, min_steps: int = 20
) -> DataFrame:
    """Return the days on which a video's view growth factor is an outlier for its age.

    Day-over-day factors are grouped by dataset and age. A factor is an outlier if it is more than
    ``mad_threshold`` median absolute deviations (MADs) from its group's median. Both medians are exact.
    """
    window = video_timeline_window()
    cohort_keys = ["dataset", "age"]
    daily_factors = materialize(
        video_days(snapshots.filter(col("views") > 0))
        .select(
            *VIDEO_DAY_KEYS,
            datediff("day", F.min("day").over(window)).alias("age"),
            "views",
            (col("views") / lag("views").over(window)).alias("factor"),
            datediff("day", lag("day").over(window)).alias("gap"),
        )
        .filter(col("gap") == 1)
        .drop("gap")
    )
    medians = materialize(
        lower_medians(daily_factors, cohort_keys, col("factor"), "median_factor")
    )
    with_medians = (
        lookup_join(daily_factors, medians, cohort_keys)
        .filter(col("size") >= min_steps)
        .drop("size")
    )
    deviation = F.abs(col("factor") - col("median_factor"))
    mads = (
        materialize(lower_medians(with_medians, cohort_keys, deviation, "spread"))
        .filter(col("spread") > 0)
        .drop("size")
    )
    return lookup_join(with_medians, mads, cohort_keys).filter(
        deviation > mad_threshold * col("spread")
    )


def fit_growth_curves(snapshots: DataFrame) -> DataFrame:
    """Fit ``views = first views * (1 + days since the first day) ** exponent`` for each category.

    Uses least squares on a log-log scale. Each video is assigned the category it had on its first day.
    """
    window = video_timeline_window()
    daily_peaks = (
        filter_keyed_snapshots(snapshots.filter(col("views") > 0))
        .withColumn("minus_views", -col("views"))
        .groupBy(order_by_cardinality(*VIDEO_DAY_KEYS))
        .agg(least_row("minus_views", "category_id").alias("top"))
    )
    points = materialize(
        daily_peaks.select(
            first("top.category_id").over(window).alias("category_id"),
            log(1 + datediff("day", first("day").over(window))).alias("x"),
            log(col("top.minus_views") / first("top.minus_views").over(window)).alias(
                "y"
            ),
        ).filter(col("x") > 0)
    )
    x, y = col("x"), col("y")
    slopes = materialize(
        points.groupBy("category_id").agg(
            (F.sum(x * y) / F.sum(x * x)).alias("exponent")
        )
    )
    # Use a second pass: deriving residuals from the sums causes catastrophic cancellation for a close fit.
    residual = y - col("exponent") * x
    return (
        lookup_join(points, slopes, ["category_id"])
        .groupBy("category_id", "exponent")
        .agg(count("*").alias("points"), sqrt(avg(residual * residual)).alias("rmse"))
        .select("category_id", "points", "exponent", "rmse")
    )
