"""File-level and record-level validation of an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from trendlens.files import list_files, escape_glob
from trendlens.functions.counters import null_to_zero
from trendlens.functions.names import category_file_name
from trendlens.scratch import materialize, scratch_scope
from trendlens.sources.archive import Archive, parse_snapshots, cast_raw_column
from trendlens.sources.categories import category_files
from trendlens.sources.csv_export import BACKSLASH_ESCAPE
from trendlens.sources.text_files import file_listing_to_df

# Required key, date and counter columns, in the order their validation errors are reported.
CHECKED_COLUMNS = [
    "video_id",
    "trending_date",
    "channel_title",
    "category_id",
    "views",
    "likes",
    "dislikes",
]


def audit_folder(
    spark: SparkSession,
    input_dir: str,
    escape: str = BACKSLASH_ESCAPE,
    category_dir: str | None = None,
) -> DataFrame:
    """Return one row per file in ``input_dir`` with its validation status.

    ``status`` is ``ignored`` (not a dataset), ``missing_columns``, ``empty`` (header only) or ``ok``.
    Category files are looked up in ``category_dir``, which defaults to ``input_dir``.
    """
    archive = Archive(spark, input_dir, escape)
    listing = file_listing_to_df(spark, list_files(spark, input_dir, recursive=True))
    category_listing = category_files(spark, category_dir or input_dir).listing.select(
        col("file_name").alias("category_file")
    )
    record_counts = archive.raw_records().groupBy("file_name").count()

    is_dataset = isnotnull("missing")
    has_required_columns = size("missing") == 0
    status = (
        when(~is_dataset, "ignored")
        .when(~has_required_columns, "missing_columns")
        .when(isnull("count"), "empty")
        .otherwise("ok")
    )
    return (
        listing.join(archive.headers(), "file_name", "left")
        .join(record_counts, "file_name", "left")
        .join(
            category_listing,
            category_file_name("file_name") == col("category_file"),
            "left",
        )
        .select(
            "file_name",
            status.alias("status"),
            "missing",
            "extra",
            when(has_required_columns, null_to_zero("count")).alias("records"),
            when(is_dataset, isnotnull("category_file")).alias("has_category_file"),
        )
    )


def record_validation_errors() -> Column:
    """List a raw record's faults, such as ``trending_date:unreadable,likes:missing``; empty if it is clean."""
    errors = [
        when(isnull(name), f"{name}:missing").when(
            cast_raw_column(name).isNull(), f"{name}:unreadable"
        )
        for name in CHECKED_COLUMNS
    ]
    return concat_ws(",", *errors)


def load_with_quarantine(
    spark: SparkSession, input_dir: str, output_dir: str, escape: str = BACKSLASH_ESCAPE
) -> DataFrame:
    """Load ``input_dir`` into two new tables and return written record counts by dataset and validation errors.

    Valid records are written to ``<output_dir>/clean`` as snapshots. Invalid records go to ``<output_dir>/quarantine``
    with their file name, raw values and errors (``faults``), so they can be fixed and reloaded.
    """
    with scratch_scope(spark):
        records = materialize(
            Archive(spark, input_dir, escape)
            .raw_records()
            .withColumn("faults", record_validation_errors())
        )
        is_valid = col("faults") == ""
        parse_snapshots(records.filter(is_valid)).write.parquet(f"{output_dir}/clean")
        records.filter(~is_valid).write.parquet(f"{output_dir}/quarantine")

    def read_output(destination: str, schema: str) -> DataFrame:
        df = spark.read.schema(schema).parquet(
            escape_glob(f"{output_dir}/{destination}")
        )
        return df.withColumn("destination", lit(destination))

    return (
        read_output("quarantine", "dataset string, faults string")
        .unionByName(
            read_output("clean", "dataset string").withColumn("faults", lit(""))
        )
        .groupBy("dataset", "faults", "destination")
        .agg(count("*").alias("records"))
    )
