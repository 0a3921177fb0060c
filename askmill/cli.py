"""The command line: run some or all of the five jobs from an input to an output folder."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from askmill.plans.forum import Forum
from askmill.plans.phases import JOBS, output_manifest, run_jobs
from askmill.plans.reporting import export_report
from askmill.runtime import log, report


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="askmill", description=__doc__)
    parser.add_argument(
        "--input", required=True, help="folder of the forum's raw tables"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the corpus and the exports"
    )
    parser.add_argument(
        "--job",
        action="append",
        choices=list(JOBS),
        help="run only this job; may be repeated",
    )
    parser.add_argument(
        "--sample",
        type=int,
        metavar="N",
        help="fit the tag classifier to about N questions",
    )
    parser.add_argument(
        "--redo", action="store_true", help="run jobs even if they are done"
    )
    parser.add_argument(
        "--report",
        action="store_true",
        help="then export the tables behind the report's charts",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected jobs, report their outputs and return the exit code (1 on failure)."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.builder.appName("askmill").getOrCreate()
    forum = Forum(spark, args.input, args.output)
    try:
        run_jobs(forum, args.job or JOBS, args.sample, args.redo)
        if args.report:
            export_report(forum)
    except FileNotFoundError as error:
        log.error("%s", error)
        return 1
    except Exception:
        log.exception("A job failed; run again to resume")
        return 1
    report("output", output_manifest(forum))
    return 0
