"""Run one corpus job and store its result: ``python -m tableprep.llm JOB DATA_DIR OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tableprep.llm import jobs
from tableprep.sources.versions import VersionedFolder

JOBS = (
    jobs.languages,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.near_duplicates,
    jobs.benchmark_overlaps,
    jobs.personal_data,
    jobs.token_counts,
    jobs.piece_ids,
    jobs.mixed_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and publish its full result as a new version in the output folder."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    builder = SparkSession.builder.appName("tableprep").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    published_df = VersionedFolder(spark, output).publish(
        job(spark, **options), job=job.__name__
    )
    print(f"{published_df.count()} rows stored in {output}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tableprep.llm", description="Run one job over a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds documents.parquet"
        )
        subparser.add_argument("output", help="the folder to publish the result in")
        if "tokenizers" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--tokenizers", help="their folder (default: TOKENIZER_DIR)"
            )
    return parser


if __name__ == "__main__":
    main()
