"""The data model shared by all reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from trendlens.functions.dates import format_day
from trendlens.sources.document_layout import Field, Level, build_document_fragments


@dataclass(frozen=True)
class Report:
    """A report over any number of datasets, represented as a typed table and as nested JSON documents.

    ``rows`` is the table. ``levels`` defines the nested array under ``root_key``, the only top-level JSON key.
    ``lists`` has one row per innermost array, with its dataset and an upper bound on its length.
    """

    number: int
    root_key: str
    rows: DataFrame
    levels: Sequence[Level]
    lists: DataFrame

    def pieces(self, datasets: DataFrame) -> DataFrame:
        """Return this report's JSON fragments for each dataset in ``datasets``."""
        return build_document_fragments(
            datasets, self.number, self.root_key, self.levels
        )

    def lengths(self) -> DataFrame:
        """Return array length bounds, so the writer can estimate document sizes without rendering them."""
        return self.lists.toDF("dataset", "length").withColumn(
            "report", lit(self.number)
        )


def date_range_fields() -> list[Field]:
    """Return the ``start_date`` and ``end_date`` fields formatted for JSON output."""
    return [(name, format_day(name)) for name in ("start_date", "end_date")]
