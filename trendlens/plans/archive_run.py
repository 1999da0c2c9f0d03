"""The main job: generate six JSON reports per dataset from a directory of snapshot CSV and category files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, lit, size, when

from trendlens.files import FileInfo, create_folder
from trendlens.functions.counters import null_to_zero
from trendlens.functions.names import category_file_name, extract_dataset
from trendlens.plans.publishing import publish_all
from trendlens.scratch import materialize, scratch_path, scratch_scope, write_table
from trendlens.sources.archive import Archive, list_dataset_files
from trendlens.sources.categories import category_files, read_category_folder
from trendlens.sources.csv_export import BACKSLASH_ESCAPE
from trendlens.sources.documents import tombstone_documents
from trendlens.sources.stored_table import StoredTable
from trendlens.sources.text_files import file_listing_to_df


def run_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    escape: str = BACKSLASH_ESCAPE,
    files: Sequence[FileInfo] | None = None,
) -> DataFrame:
    """Publish reports for every dataset in ``input_dir``, or only for ``files``, overwriting existing documents.

    Returns each ``file_name`` with its ``missing`` columns and its ``status``: ``published``, ``empty`` or
    ``rejected``. Existing documents for empty or rejected files are tombstoned so stale output is not read as current.
    The CSV input is parsed once and materialized as a columnar table, so each report reads only what it needs.
    """
    archive = Archive(spark, input_dir, escape, files)
    status = (
        when(size("missing") > 0, "rejected")
        .when(isnull("dataset"), "empty")
        .otherwise("published")
    )
    statuses_path = scratch_path(spark, "outcomes")
    with scratch_scope(spark):
        snapshots = materialize(archive.snapshots())
        publish_all(snapshots, read_category_folder(spark, input_dir), output_dir)
        non_empty_datasets = snapshots.select("dataset").distinct()
        file_checks = archive.headers().join(
            non_empty_datasets, extract_dataset("file_name") == col("dataset"), "left"
        )
        statuses = write_table(
            file_checks.select("file_name", "missing", status.alias("status")),
            statuses_path,
        )
    unpublished = statuses.filter(col("status") != "published")
    tombstone_documents(
        unpublished.select(extract_dataset("file_name").alias("dataset")), output_dir
    )
    return statuses


class ResumableRun:
    """Runs :func:`run_reports` in batches of files (waves), so an interruption loses only the current batch.

    A file is recorded in the ledger table ``<output_dir>/_finished`` once all documents in its batch are
    written. Later runs with the same output directory skip recorded files, unless the file or its category
    file has changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        escape: str = BACKSLASH_ESCAPE,
    ):
        self._spark = spark
        self._input_dir = input_dir
        self._output_dir = output_dir
        self._escape = escape
        create_folder(spark, output_dir)
        schema = "file_name string, version string, status string, run int"
        self._ledger = StoredTable(
            spark, f"{output_dir}/_finished", schema, key=["file_name"]
        )
        self._waves_finished = 0
        self.number: int = (
            self._ledger.read().agg(null_to_zero(F.max("run"))).first()[0] + 1
        )

    def run(self, files_per_wave: int = 10_000) -> None:
        """Process all pending files. Writes nothing if no files are pending."""
        pending_files = self.pending()
        for start in range(0, len(pending_files), files_per_wave):
            self.finish(pending_files[start : start + files_per_wave])

    def pending(self) -> list[FileInfo]:
        """List the dataset files whose current version has not been processed."""
        listing = self._versioned(list_dataset_files(self._spark, self._input_dir))
        unprocessed = listing.join(
            self._ledger.read(), ["file_name", "version"], "left_anti"
        )
        return sorted(
            FileInfo(*row)
            for row in unprocessed.select(
                "file_name", "size", "modified"
            ).toLocalIterator()
        )

    def finish(self, files: Sequence[FileInfo]) -> None:
        """Publish reports for one batch of files, recording each file's status only after publishing succeeds."""
        versions = self._versioned(files).withColumn("run", lit(self.number))
        with scratch_scope(self._spark):
            statuses = run_reports(
                self._spark, self._input_dir, self._output_dir, self._escape, files
            )
            self._waves_finished += 1
            self._ledger.upsert(
                statuses.join(versions, "file_name"),
                f"run-{self.number}-wave-{self._waves_finished}",
            )

    def finished(self) -> DataFrame:
        """Return each fully published ``dataset`` and the run that published it, as ``finished_in_run``."""
        published = self._ledger.read().filter(col("status") == "published")
        return published.select(
            extract_dataset("file_name").alias("dataset"),
            col("run").alias("finished_in_run"),
        )

    def _versioned(self, files: Sequence[FileInfo]) -> DataFrame:
        """Return a listing with a ``version`` built from the size and mtime of each file and its region's category file."""
        fingerprint = concat_ws("@", "size", "modified")
        category_versions = (
            category_files(self._spark, self._input_dir)
            .listing.select("file_name", fingerprint)
            .toDF("list", "state")
        )
        listing = file_listing_to_df(self._spark, files).join(
            category_versions, category_file_name("file_name") == col("list"), "left"
        )
        return listing.withColumn("version", concat_ws(" ", fingerprint, "state"))
