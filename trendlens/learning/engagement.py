"""K-means clustering of popular videos by engagement, measured as likes and dislikes per view."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, log, rint

from trendlens.functions.counters import POPULAR_MIN_VIEWS
from trendlens.operators.extremes import greatest_row
from trendlens.operators.joins import broadcast_if_small
from trendlens.operators.ranking import ascending, top_k
from trendlens.scratch import materialize
from trendlens.sources.schema import COUNTER_COLUMNS

_RATE_COLUMNS = ["log_like_rate", "log_dislike_rate"]
_CELLS_PER_UNIT = 20
_GRID_PARTITIONS = 4


def cluster_by_engagement(
    snapshots: DataFrame, k: int = 4, min_views: int = POPULAR_MIN_VIEWS
) -> DataFrame:
    """Assign each popular video to one of at most ``k`` clusters, numbered by ascending mean like rate.

    Centroids are fitted to a fine grid of weighted cells rather than to individual videos. The grid is
    bounded by the log range of 64-bit counters, so iterations cost the same at any scale. Sorting the grid
    makes the centroids deterministic regardless of input partitioning.
    """
    points = materialize(
        snapshots.dropna(subset="video_id")
        .filter((col("views") > min_views) & (col("likes") > 0) & (col("dislikes") > 0))
        .groupBy("video_id")
        .agg(greatest_row(*COUNTER_COLUMNS).alias("top"))
        .select(
            "video_id",
            *(
                log(col("top")[name] / col("top.views"))
                for name in ("likes", "dislikes")
            )
        )
        .toDF("video_id", *_RATE_COLUMNS)
    )
    if points.isEmpty():
        return points.withColumn("cluster", lit(1))
    scaled_rates = [col(rate) * _CELLS_PER_UNIT for rate in _RATE_COLUMNS]
    grid = (
        materialize(
            points.groupBy(array(*map(rint, scaled_rates)).alias("cell")).count()
        )
        .repartition(_GRID_PARTITIONS, "cell")
        .sortWithinPartitions("cell")
        .withColumn("features", array_to_vector(col("cell")))
    )
    model = KMeans(
        k=k, weightCol="count", seed=1, initSteps=5, tol=0.01, solver="row"
    ).fit(grid)

    assigned = model.transform(
        points.withColumn("features", array_to_vector(array(*scaled_rates)))
    )
    means = assigned.groupBy("prediction").agg(avg("log_like_rate").alias("mean"))
    cluster_ranks = materialize(
        top_k(means, [], ascending("mean", "prediction"), k, "cluster")
    )
    clustered = assigned.join(broadcast_if_small(cluster_ranks), "prediction")
    return clustered.select(*points.columns, col("cluster").cast("int"))
