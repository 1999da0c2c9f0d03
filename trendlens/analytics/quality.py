"""Data quality checks on snapshots: invalid values and ids, duplicate rows, stale counters and missing days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    sequence,
    sort_array,
    stack,
    struct,
    when,
)

from trendlens.functions.counters import null_to_zero
from trendlens.functions.dates import month_start, parse_day, week_start
from trendlens.functions.names import is_valid_video_id
from trendlens.functions.text import digest, is_blank
from trendlens.operators.joins import join_on
from trendlens.operators.periods import date_bounds
from trendlens.operators.skew import lookup_join
from trendlens.operators.videos import (
    VIDEO_KEYS,
    VIDEO_DAY_KEYS,
    filter_keyed_snapshots,
    video_days,
    video_timeline_window,
)
from trendlens.scratch import materialize
from trendlens.sources.schema import COUNTER_COLUMNS, NUMERIC_COLUMNS, SNAPSHOT_COLUMNS

# Columns compared by digest to avoid shuffling their full text.
_LONG_TEXT_COLUMNS = ("tags", "description")


def profile_columns(records: DataFrame) -> DataFrame:
    """Profile each snapshot column per dataset: null, blank, invalid and exact distinct counts.

    Expects records whose ``trending_date`` is still a string. All columns share one scan and one large shuffle.
    """
    unpivoted = records.select(
        "dataset", inline(array(*map(_build_profile_struct, SNAPSHOT_COLUMNS)))
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return value_counts.groupBy("dataset", "column_name").agg(
        F.sum("count").alias("snapshots"),
        count_rows_where(isnull("value")).alias("null_values"),
        count_rows_where(col("is_blank")).alias("blanks"),
        count_rows_where(isnotnull("value") & col("is_invalid")).alias("invalid"),
        count("value").alias("distinct_values"),
        F.max("length").cast("long").alias("max_length"),
    )


def _build_profile_struct(name: str) -> Column:
    is_numeric = name in NUMERIC_COLUMNS
    invalid_conditions = {
        "video_id": ~is_valid_video_id("video_id"),
        "trending_date": parse_day("trending_date").isNull(),
        **{counter: col(counter) < 0 for counter in COUNTER_COLUMNS},
    }
    return struct(
        lit(name).alias("column_name"),
        (col(name).cast("string") if is_numeric else _comparison_key(name))
        .cast("binary")
        .alias("value"),
        (lit(False) if is_numeric else is_blank(col(name))).alias("is_blank"),
        invalid_conditions.get(name, lit(False)).alias("is_invalid"),
        (lit(None) if is_numeric else length(name)).cast("int").alias("length"),
    )


def _comparison_key(name: str) -> Column:
    return digest(name) if name in _LONG_TEXT_COLUMNS else col(name)


def find_duplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the videos listed more than once on a day, and the columns with conflicting values.

    ``versions`` is 1 for exact duplicates. Wide columns are compared only for duplicated keys.
    """
    compared_columns = [
        name for name in SNAPSHOT_COLUMNS if name not in ("video_id", "trending_date")
    ]
    keyed_snapshots = filter_keyed_snapshots(snapshots)
    duplicate_keys = materialize(
        keyed_snapshots.groupBy(*VIDEO_DAY_KEYS)
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    comparison_rows = keyed_snapshots.select(
        *VIDEO_DAY_KEYS,
        *(_comparison_key(name).alias(name) for name in compared_columns)
    )

    def get_name_if_conflicting(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(name) != F.max(name)), name)

    return (
        lookup_join(comparison_rows, duplicate_keys, VIDEO_DAY_KEYS, size="copies")
        .distinct()
        .groupBy(*VIDEO_DAY_KEYS, "copies")
        .agg(
            count("*").alias("versions"),
            array_compact(array(*map(get_name_if_conflicting, compared_columns))).alias(
                "differing"
            ),
            F.min("views").alias("min_views"),
            F.max("views").alias("max_views"),
        )
    )


def find_stale_counters(snapshots: DataFrame, min_days: int = 3) -> DataFrame:
    """Return runs of at least ``min_days`` successive trending days on which a video's view count was unchanged.

    A trending video's views should keep rising, so such a run suggests a stale source and contributes no growth.
    """
    views_changed = col("views") != lag("views").over(video_timeline_window())
    return (
        video_days(snapshots.dropna(subset="views"))
        .withColumn("has_moved", views_changed)
        .withColumn("run", count_if("has_moved").over(video_timeline_window()))
        .groupBy(*VIDEO_KEYS, "run", "views")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            count("*").alias("days"),
        )
        .filter(col("days") >= min_days)
        .drop("run")
    )


def find_recoverable_ids(snapshots: DataFrame) -> DataFrame:
    """Suggest replacements for null or invalid video ids by matching valid rows on channel and title.

    ``candidates`` counts the distinct matching ids across all datasets, and ``recovered_video_id`` is set if
    there is exactly one. Rows without a channel or title have no candidates.
    """
    join_keys = ["channel_title", "title"]
    has_valid_id = is_valid_video_id("video_id").eqNullSafe(True)
    invalid_ids = materialize(
        snapshots.filter(~has_valid_id)
        .groupBy(*VIDEO_KEYS, *join_keys)
        .agg(count("*").alias("snapshots"))
    )
    valid_ids = (
        snapshots.filter(has_valid_id)
        .dropna(subset=join_keys)
        .select(*join_keys, "video_id")
    )
    matches = (
        lookup_join(
            valid_ids,
            materialize(invalid_ids.select(join_keys).distinct()),
            join_keys,
            "left_semi",
        )
        .distinct()
        .groupBy(*join_keys)
        .agg(count("*").alias("candidates"), F.min("video_id").alias("candidate"))
    )
    recovered_id = when(col("candidates") == 1, col("candidate"))
    return join_on(invalid_ids, matches, join_keys, "left").select(
        *invalid_ids.columns,
        null_to_zero("candidates").alias("candidates"),
        recovered_id.alias("recovered_video_id")
    )


def find_calendar_gaps(snapshots: DataFrame) -> DataFrame:
    """List every week and month in each dataset's date range, with the days that have no snapshots."""
    daily_counts = materialize(snapshots.groupBy("dataset", "day").count())
    offsets = explode(sequence(lit(0), datediff("last_day", "first_day")))
    date_spine = (
        date_bounds(daily_counts)
        .withColumn("offset", offsets)
        .withColumn("day", date_add("first_day", "offset"))
    )
    periods = stack(
        lit(2), lit("week"), week_start("day"), lit("month"), month_start("day")
    )
    return (
        join_on(date_spine, daily_counts, ["dataset", "day"], "left")
        .select("*", periods.alias("unit", "period_start"))
        .groupBy("dataset", "unit", "period_start")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            null_to_zero(F.sum("count")).alias("snapshots"),
            count("count").alias("days_with_rows"),
            sort_array(collect_list(when(isnull("count"), col("day")))).alias(
                "missing_days"
            ),
        )
    )
