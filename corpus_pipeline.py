"""Build training shards from raw documents: toxicity filtering, deduplication, decontamination, mixing, sharding.

Each stage takes the session, the previous stage's output, and the input directory, from which it reads only the
labels and benchmark tables. All stages except the last preserve the input columns. See the operator that each stage
calls for how it handles nulls, duplicate rows and empty tables.
"""

import argparse
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from trendlens.files import create_marker, exists, escape_glob, read_marker
from trendlens.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from trendlens.llm.queries import fit_mixture, read
from trendlens.scratch import scratch_path, scratch_scope, write_table
from trendlens.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose deobfuscated text is classified as toxic."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, read(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them."""
    return decontamination.remove_overlaps(docs, read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each domain reaches its target token share."""
    rates, _ = fit_mixture(docs, read(spark, sf_dir, "labels"))
    return mixing.resample(docs, rates)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a ``shard`` column and repartition by it."""
    assigned_df, _ = sharding.assign_shards(docs)
    return sharding.repartition_by_shard(assigned_df)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet.

    Checkpoints are written to ``work_dir``, which defaults to a scratch directory that lasts until the application
    ends. Passing the ``work_dir`` of an interrupted run resumes after its last completed stage; the input tables must
    not have changed in between. A stage's scratch tables are deleted as soon as its output is written.
    """
    work_dir = work_dir or scratch_path(spark, "pipeline")
    input_dir = sf_dir.rstrip("/")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        marker_path = f"{work_dir}/{name}.finished"
        if not exists(spark, marker_path):
            attempt_id = f"{name}-{uuid.uuid4().hex}"
            with scratch_scope(spark):
                write_table(stage(spark, docs, sf_dir), f"{work_dir}/{attempt_id}")
            create_marker(
                spark,
                marker_path,
                json.dumps({"tables": input_dir, "result": attempt_id}),
            )
        checkpoint = json.loads(read_marker(spark, marker_path))
        if checkpoint["tables"] != input_dir:
            raise ValueError(f"{work_dir} belongs to a run on {checkpoint['tables']}.")
        docs = spark.read.parquet(escape_glob(f"{work_dir}/{checkpoint['result']}"))
    return docs


def main() -> None:
    """Run the pipeline on a directory of input tables and write Parquet output partitioned by shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the shards")
    parser.add_argument(
        "--work-dir",
        help="a shared folder that keeps each stage's result, so that a run can resume",
    )
    args = parser.parse_args()
    sharded_df = run(build_session("corpus-pipeline"), args.tables, args.work_dir)
    sharded_df.write.parquet(args.output, partitionBy="shard")


if __name__ == "__main__":
    main()
