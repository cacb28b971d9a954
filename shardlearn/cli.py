"""Run one job from the command line."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shardlearn.catalog import Job, all_jobs
from shardlearn.operators.partitioning import (
    SHUFFLE_PARTITIONS,
    estimate_partition_count,
)
from shardlearn.session import create_local_session
from shardlearn.sources.storage import folder_bytes, resolve_output_dir, publish
from shardlearn.streaming.runner import Pace

_JOB_OPTIONS = {
    "--csv-dir": "csv_dir",
    "--episode": "episode",
    "--learned-dir": "learned_dir",
    "--every": "pace",
}


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    job_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job_fn).splitlines()[0]}"
        for name, job_fn in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="shardlearn",
        description="Run one job, write what it returns to <out-dir>/result and show the first rows.",
        epilog=f"jobs:\n{job_help}".replace("%", "%%"),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument(
        "--out-dir",
        help="where to write; name an earlier run's folder to go on from it",
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine; leave out under spark-submit"
    )
    parser.add_argument(
        "--csv-dir", help="read the bank's exports from the CSV files in this folder"
    )
    parser.add_argument(
        "--episode",
        type=int,
        help="load this episode's checkpoints in place of the newest",
    )
    parser.add_argument(
        "--learned-dir",
        help="take agents' checkpoints from this output folder of a learning job",
    )
    parser.add_argument(
        "--every",
        dest="pace",
        metavar="INTERVAL",
        type=lambda interval: Pace(every=interval),
        help="keep a stream running and look for new files this often, such as '30 seconds'",
    )
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Parse the arguments and run the selected job from ``jobs``, which defaults to the catalog."""
    jobs = jobs or all_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job_fn = jobs[args.job]
    job_params = inspect.signature(job_fn).parameters
    options = {}
    for flag, name in _JOB_OPTIONS.items():
        if getattr(args, name) is not None:
            if name not in job_params:
                parser.error(f"{args.job} does not take {flag}")
            options[name] = getattr(args, name)

    spark = (
        create_local_session(args.cores)
        if args.cores
        else SparkSession.builder.appName(args.job).getOrCreate()
    )
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(
            SHUFFLE_PARTITIONS,
            estimate_partition_count(spark, folder_bytes(spark, args.data_dir)),
        )
    out_dir = resolve_output_dir(spark, args.out_dir)
    if "out_dir" in job_params:
        options["out_dir"] = out_dir
    print(f"writing to {out_dir}")
    publish(job_fn(spark, args.data_dir, **options), f"{out_dir}/result").show()
