"""CSV export of snapshot records for external tools, partitioned by dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from trendlens.files import escape_glob
from trendlens.sources.schema import RECORD_SCHEMA, SNAPSHOT_COLUMNS

# The two common ways to escape a quote inside a quoted field: \" and "".
BACKSLASH_ESCAPE = "\\"
DOUBLED_QUOTES = '"'


def write_csv(
    records: DataFrame, folder: str, escape: str, records_per_file: int = 200_000
) -> None:
    """Write records to ``<folder>/dataset=<name>/``, with a header in each file. The folder must not exist.

    Multiline CSV is not splittable (one task reads each file), so files are kept small.
    """
    (
        records.select("dataset", *SNAPSHOT_COLUMNS)
        .write.partitionBy("dataset")
        .options(maxRecordsPerFile=records_per_file, **_dialect(escape))
        .csv(folder)
    )


def read_csv(spark: SparkSession, folder: str, escape: str) -> DataFrame:
    """Read the output of :func:`write_csv`. All values round-trip except empty strings, which become null."""
    records = spark.read.options(**_dialect(escape)).csv(
        escape_glob(folder), RECORD_SCHEMA, multiLine=True
    )
    return records.select(
        coalesce("dataset", lit("")).alias("dataset"), *SNAPSHOT_COLUMNS
    )


def _dialect(escape: str) -> dict[str, str | bool]:
    return {
        "header": True,
        "lineSep": "\n",
        "escape": escape,
        # With doubled quotes this defaults to NUL, so a NUL character next to a quote would be dropped.
        "charToEscapeQuoteEscaping": escape,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
