"""Run one corpus operator on a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from trendlens.llm import queries
from trendlens.session import build_session

JOBS = {
    "fingerprints": queries.document_fingerprints,
    "near-duplicates": queries.near_duplicate_classes,
    "secrets": queries.secret_spans,
    "toxicity": queries.toxicity_scores,
    "languages": queries.language_predictions,
    "mixture": queries.mixture_rates,
    "redact": queries.redacted_documents,
    "benchmark-overlap": queries.benchmark_overlap,
}
# These jobs write their own output files and return a DataFrame that describes them.
PACKAGING_JOBS = {"shards": queries.shard_assignments, "warc": queries.warc_round_trip}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result to ``<output>/result``, with any shards or archives alongside it."""
    parser = argparse.ArgumentParser("python -m trendlens.llm", description=__doc__)
    parser.add_argument("job", choices=[*JOBS, *PACKAGING_JOBS])
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet and the other tables that the job reads",
    )
    parser.add_argument("output", help="a new folder")
    args = parser.parse_args(argv)
    spark = build_session(f"corpus-{args.job}")
    if args.job in PACKAGING_JOBS:
        result = PACKAGING_JOBS[args.job](spark, args.tables, args.output)
    else:
        result = JOBS[args.job](spark, args.tables)
    result.write.parquet(f"{args.output}/result")


if __name__ == "__main__":
    main()
