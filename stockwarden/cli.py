"""The command line: list the jobs, run one, build the warehouse layers, or query them."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockwarden.plans import get_all_jobs
from stockwarden.plans.layers import LAYERS
from stockwarden.policy import Policy
from stockwarden.session import build_session
from stockwarden.sources.scratch import clearing_stashes
from stockwarden.sources.warehouse import Warehouse

log = logging.getLogger("stockwarden")

# Options that are passed to a job if it has a parameter of the same name.
_JOB_OPTION_NAMES = (
    "warehouse",
    "policy",
    "seed",
    "files_per_batch",
    "every",
    "layers",
)


def _build_parser() -> argparse.ArgumentParser:
    base_parser = argparse.ArgumentParser(add_help=False)
    base_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    base_parser.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    job_parser = argparse.ArgumentParser(add_help=False, parents=[base_parser])
    job_parser.add_argument(
        "--data", required=True, help="folder of the input tables, or a raw layer"
    )
    job_parser.add_argument(
        "--policy", type=Policy.from_toml, help="TOML file of policy overrides"
    )

    parser = argparse.ArgumentParser(prog="stockwarden", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it is for")

    layers_parser = subparsers.add_parser(
        "layers", parents=[job_parser], help="build warehouse layers"
    )
    layers_parser.add_argument(
        "layers", nargs="*", default=LAYERS, help="default: bronze silver gold"
    )
    layers_parser.add_argument(
        "--warehouse", required=True, help="folder of the output tables"
    )
    layers_parser.set_defaults(job="run_layers")

    run_parser = subparsers.add_parser("run", parents=[job_parser], help="run one job")
    run_parser.add_argument(
        "job", choices=get_all_jobs(), metavar="job", help="a name shown by list"
    )
    run_parser.add_argument(
        "--warehouse", help="folder of the output tables, for jobs that store any"
    )
    run_parser.add_argument("--seed", type=int, help="seed of a drill or sample")
    run_parser.add_argument(
        "--files-per-batch", type=int, help="batch size of a stream"
    )
    run_parser.add_argument(
        "--every", help='keep a stream running, at an interval such as "1 minute"'
    )

    sql_parser = subparsers.add_parser(
        "sql", parents=[base_parser], help="query the stored layers"
    )
    sql_parser.add_argument(
        "statement", help="Spark SQL over views such as bronze_events"
    )
    sql_parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    return parser


def _run_sql(spark: SparkSession, statement: str, warehouse: str) -> DataFrame:
    log.info("views: %s", ", ".join(Warehouse(spark, warehouse).create_views()))
    return spark.sql(statement)


def _resolve_command(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> Callable[[SparkSession], DataFrame]:
    if args.command == "sql":
        return partial(_run_sql, statement=args.statement, warehouse=args.warehouse)
    job = get_all_jobs()[args.job]
    parameters = inspect.signature(job).parameters
    options = {
        name: vars(args)[name]
        for name in _JOB_OPTION_NAMES
        if vars(args).get(name) is not None
    }
    if unsupported := options.keys() - parameters.keys():
        parser.error(f"{args.job} takes no {' or '.join(sorted(unsupported))}")
    if "warehouse" in parameters and not args.warehouse:
        parser.error(f"{args.job} stores tables, and needs --warehouse")
    return partial(job, data_dir=args.data, **options)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 0 on success, 1 if the job failed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in get_all_jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    run_command = _resolve_command(parser, args)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = build_session(args.master)
        with clearing_stashes(spark):
            result = run_command(spark)
            if args.output:
                result.write.parquet(args.output)
            else:
                result.show(30, truncate=False)
    except Exception:
        log.exception("%s failed", vars(args).get("job", args.command))
        return 1
    return 0
