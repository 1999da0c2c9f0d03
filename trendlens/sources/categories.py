"""Regional category file parsing and category name lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    from_json,
    json_array_length,
    lit,
    min_by,
    posexplode,
)

from trendlens.files import list_files
from trendlens.functions.names import (
    CATEGORY_SUFFIX,
    category_file_name,
    extract_region,
)
from trendlens.sources.text_files import TextFiles

# Parse items individually so that one malformed item does not invalidate the whole list.
CATEGORY_FILE_SCHEMA = "items array<string>"
CATEGORY_ITEM_SCHEMA = "id string, snippet struct<title: string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def category_files(spark: SparkSession, folder: str) -> TextFiles:
    """Return the category files in a folder."""
    return TextFiles(
        spark,
        folder,
        [
            file
            for file in list_files(spark, folder)
            if file.name.endswith(CATEGORY_SUFFIX)
        ],
    )


def read_category_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``<region>_category_id.json`` files into one row per region and ``category_key``.

    ``category_name`` and ``position`` come from the first occurrence of an id, and ``listings`` counts its
    occurrences. Items without an id and files with invalid JSON are skipped.
    """
    files = category_files(spark, folder)
    return parse_category_files(
        files.read(files.whole()).select("file_name", col("content").cast("string"))
    )


def parse_category_files(files: DataFrame) -> DataFrame:
    """Parse rows of ``file_name`` and ``content`` into the lookup described in :func:`read_category_folder`."""
    # Spark's parser stops after the first JSON value. Wrap the content in an array to detect trailing data.
    is_single_document = (
        json_array_length(concat(lit("["), "content", lit(", null]"))) == 2
    )
    items = from_json("content", CATEGORY_FILE_SCHEMA, _STRICT_JSON_OPTIONS)["items"]
    return (
        files.filter(
            (col("file_name") == category_file_name("file_name")) & is_single_document
        )
        .select(
            extract_region("file_name").alias("region"),
            posexplode(items).alias("index", "item"),
        )
        .withColumn("item", from_json("item", CATEGORY_ITEM_SCHEMA))
        .filter(col("item.id").isNotNull())
        .groupBy("region", col("item.id").alias("category_key"))
        .agg(
            min_by("item.snippet.title", "index").alias("category_name"),
            (F.min("index") + 1).cast("long").alias("position"),
            count("*").alias("listings"),
        )
    )


def with_category_name(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category_name`` to rows with a ``dataset`` and ``category_id``. Unmatched ids get null.

    Ids are compared as strings, so the key ``024`` does not match category 24.
    """
    lookup = categories.select(
        col("region").alias("_region"),
        col("category_key").alias("_key"),
        "category_name",
    )
    join_cond = (extract_region("dataset") == col("_region")) & (
        col("category_id").cast("string") == col("_key")
    )
    return df.join(lookup, join_cond, "left").drop("_region", "_key")
