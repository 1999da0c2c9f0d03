"""Predict a video's category from its title, tags and description."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from trendlens.learning.training import fit_and_save, extract_video_terms
from trendlens.scratch import materialize

# Feature hashing keeps the model size fixed without dropping terms, regardless of vocabulary size.
_NUM_HASH_FEATURES = 2**18


def train(videos: DataFrame, model_dir: str) -> PipelineModel:
    """Fit naive Bayes to labelled :func:`extract_video_terms` rows. It needs one pass at any data size."""
    stages = [
        StringIndexer(inputCol="category_id", outputCol="label"),
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
        ),
        NaiveBayes(smoothing=0.01),
    ]
    return fit_and_save(stages, videos, model_dir)


def classify(model: PipelineModel, videos: DataFrame) -> DataFrame:
    """Add ``predicted_category_id`` to :func:`extract_video_terms` rows, using only their terms."""
    indexer, *scoring_stages = model.stages
    category = lit(indexer.labels)[col("prediction").cast("int")].cast("int")
    return (
        PipelineModel(scoring_stages)
        .transform(videos)
        .select(*videos.columns, category.alias("predicted_category_id"))
    )


def predict_categories(snapshots: DataFrame, cutoff: date, model_dir: str) -> DataFrame:
    """Train on videos first seen before ``cutoff`` and predict categories for those first seen on or after it.

    If the training set is empty, predictions are null.
    """
    videos = materialize(extract_video_terms(snapshots))
    training = videos.filter((col("first_day") < cutoff) & isnotnull("category_id"))
    holdout = videos.filter(col("first_day") >= cutoff)
    if training.isEmpty():
        return holdout.drop("terms").withColumn(
            "predicted_category_id", lit(None).cast("int")
        )
    return classify(train(training, model_dir), holdout).drop("terms")
