"""Forecast a trending video's next-day views.

Views roughly follow a power law in video age, with a per-video exponent. Next-day log growth is then
that exponent times the change in log age, so a linear model on these interaction terms fits well.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    exp,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    try_divide,
    when,
)

from trendlens.functions.counters import null_to_zero
from trendlens.learning.training import fit_and_save
from trendlens.operators.videos import VIDEO_DAY_KEYS, video_days, video_timeline_window
from trendlens.scratch import materialize

FEATURES = ["age_step", "is_debut", "overall_trend", "recent_trend"]

# Clamp exponents and training targets so that counter drops and spikes do not distort the fit.
_EXPONENT_RANGE = (0.0, 2.0)
_LOG_GROWTH_RANGE = (-1.0, 2.0)


def daily_features(snapshots: DataFrame) -> DataFrame:
    """Return point-in-time features for each dataset, video and day with positive views.

    ``next_views`` is the next calendar day's view count, or null if the video has none for that day.
    """
    window = video_timeline_window()

    def compute_trend(earlier_views: Column, earlier_age: Column) -> Column:
        exponent = try_divide(
            log(col("views") / earlier_views), log(col("age") / earlier_age)
        )
        return _clamp(null_to_zero(exponent), *_EXPONENT_RANGE) * col("age_step")

    has_next_day = lead("day").over(window) == date_add("day", 1)
    return (
        video_days(snapshots.filter(col("views") > 0))
        .withColumn("age", datediff("day", first("day").over(window)) + 1)
        .withColumn("age_step", log((col("age") + 1) / col("age")))
        .select(
            *VIDEO_DAY_KEYS,
            "views",
            when(has_next_day, lead("views").over(window)).alias("next_views"),
            "age_step",
            (col("age") == 1).cast("double").alias("is_debut"),
            compute_trend(first("views").over(window), lit(1)).alias("overall_trend"),
            compute_trend(lag("views").over(window), lag("age").over(window)).alias(
                "recent_trend"
            ),
        )
    )


def train(examples: DataFrame, model_dir: str) -> PipelineModel:
    """Fit a linear regression to :func:`daily_features` rows with ``next_views``, using the normal equations."""
    target = _clamp(log(col("next_views") / col("views")), *_LOG_GROWTH_RANGE)
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(solver="normal", regParam=1e-4),
    ]
    return fit_and_save(stages, examples.withColumn("label", target), model_dir)


def forecast(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add ``predicted_views`` to :func:`daily_features` rows."""
    growth = exp(_clamp(col("prediction"), *_LOG_GROWTH_RANGE))
    return model.transform(examples).select(
        *examples.columns, (col("views") * growth).alias("predicted_views")
    )


def forecast_next_day(snapshots: DataFrame, cutoff: date, model_dir: str) -> DataFrame:
    """Train on days before ``cutoff`` and return predicted and actual next-day views for the remaining days.

    If the training set is empty, the forecast falls back to the current view count.
    """
    examples = materialize(daily_features(snapshots).dropna(subset="next_views"))
    training = examples.filter(col("day") < cutoff)
    holdout = examples.filter(col("day") >= cutoff)
    if training.isEmpty():
        return holdout.drop(*FEATURES).withColumn(
            "predicted_views", col("views").cast("double")
        )
    return forecast(train(training, model_dir), holdout).drop(*FEATURES)


def _clamp(value: Column, low: float, high: float) -> Column:
    return greatest(lit(low), least(lit(high), value))
