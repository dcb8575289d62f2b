"""Run a built-in job: ``python -m lakeworks crm.stage_report_net DATA_DIR``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeworks.plans import (
    corpus,
    crm,
    fleet,
    inventory,
    metrics,
    migration,
    retrieval,
    streams,
    training,
    uploads,
)
from lakeworks.session import get_session


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by ``module.function``."""
    return {
        f"{module.__name__.rpartition('.')[2]}.{name}": function
        for module in (
            corpus,
            crm,
            fleet,
            inventory,
            metrics,
            migration,
            retrieval,
            streams,
            training,
            uploads,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the job."""
    jobs = discover_jobs()
    jobs_help = "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        "lakeworks",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument(
        "--output-dir", help="where the job keeps its tables and progress"
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder instead of showing it",
    )
    args = parser.parse_args(argv)

    job = jobs[args.job]
    job_kwargs = {"output_dir": args.output_dir} if args.output_dir else {}
    if job_kwargs and "output_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} stores nothing; use --save to keep its result")
    result = job(
        SparkSession.getActiveSession() or get_session(), args.data_dir, **job_kwargs
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
