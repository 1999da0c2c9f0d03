"""Predict on a video's first trending day whether it will trend for a week or more."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    lead,
    lit,
    log,
    log1p,
    row_number,
    try_divide,
)

from trendlens.functions.counters import null_to_zero
from trendlens.learning.training import fit_and_save
from trendlens.operators.videos import (
    VIDEO_KEYS,
    VIDEO_DAY_KEYS,
    filter_keyed_snapshots,
    video_timeline_window,
)
from trendlens.scratch import materialize
from trendlens.sources.schema import COUNTER_COLUMNS

# A long run is at least LONG_RUN_DAYS distinct trending days within a video's first HORIZON_DAYS days.
LONG_RUN_DAYS = 7
HORIZON_DAYS = 14

_BASE_FEATURES = ["log_views", "log_like_rate", "log_dislike_rate"]
FEATURES = [
    *_BASE_FEATURES,
    *(f"lacks_{name}" for name in _BASE_FEATURES),
    "log_days_behind",
]


def debuts(snapshots: DataFrame) -> DataFrame:
    """Return each video's ``debut`` date per dataset, its features as of that day, and the ``long_run`` label.

    ``log_days_behind`` is ``log1p`` of the days since the video first trended in any dataset.
    """
    window = video_timeline_window()
    threshold_day = lead("day", LONG_RUN_DAYS - 1).over(window)
    first_days = (
        filter_keyed_snapshots(snapshots)
        .groupBy(*VIDEO_DAY_KEYS)
        .agg(*(F.max(name).alias(name) for name in COUNTER_COLUMNS))
        .withColumns(
            {"deciding_day": threshold_day, "day_no": row_number().over(window)}
        )
        .filter(col("day_no") == 1)
    )
    raw_features = [
        col("views"),
        try_divide("likes", "views"),
        try_divide("dislikes", "views"),
    ]
    log_features = dict(zip(_BASE_FEATURES, map(log, raw_features)))
    days_behind = datediff("day", F.min("day").over(Window.partitionBy("video_id")))
    return first_days.select(
        *VIDEO_KEYS,
        col("day").alias("debut"),
        (datediff("deciding_day", "day") < HORIZON_DAYS)
        .eqNullSafe(True)
        .alias("long_run"),
        *(null_to_zero(feature).alias(name) for name, feature in log_features.items()),
        *(
            feature.isNull().cast("double").alias(f"lacks_{name}")
            for name, feature in log_features.items()
        ),
        log1p(days_behind).alias("log_days_behind"),
    )


def train(examples: DataFrame, model_dir: str) -> PipelineModel:
    """Fit a logistic regression to :func:`debuts` rows whose outcome is known."""
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4),
    ]
    return fit_and_save(
        stages, examples.withColumn("label", col("long_run").cast("double")), model_dir
    )


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add the ``probability`` of a long run to :func:`debuts` rows."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(examples).select(
        *examples.columns, probability.alias("probability")
    )


def predict_long_runs(
    snapshots: DataFrame,
    train_until: date,
    score_from: date,
    score_until: date,
    model_dir: str,
) -> DataFrame:
    """Train on debuts up to ``train_until`` and score those from ``score_from`` to ``score_until``, inclusive.

    Leave ``HORIZON_DAYS`` between ``train_until`` and ``score_from`` to avoid leaking future data through
    the training labels. If the training set is empty, every probability is 0.5.
    """
    examples = materialize(debuts(snapshots))
    training = examples.filter(col("debut") <= train_until)
    holdout = examples.filter(col("debut").between(score_from, score_until))
    if training.isEmpty():
        return holdout.drop(*FEATURES).withColumn("probability", lit(0.5))
    return score(train(training, model_dir), holdout).drop(*FEATURES)
