"""Run the weekly job, its repairs, any single job or a stream from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from readerpulse.jobs import STREAMS, find_jobs
from readerpulse.plans.erasure import erase_readers
from readerpulse.plans.history import rebuild_runs, sync_histories
from readerpulse.plans.run_plan import PUBLISHED_DIR_SETTING
from readerpulse.plans.weekly_run import published_counts, refresh_dashboard, run_week
from readerpulse.session import build_session
from readerpulse.settings import Settings, load_settings
from readerpulse.sources.account_shards import load_shards
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.shards import SHARD_PREFIXES
from readerpulse.storage.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("readerpulse").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.action(options)


def _build_parser() -> argparse.ArgumentParser:
    input_parent = argparse.ArgumentParser(add_help=False)
    input_parent.add_argument(
        "--data-dir", required=True, help="folder of the input tables"
    )
    env_parent = argparse.ArgumentParser(add_help=False)
    env_parent.add_argument(
        "environment", help="dev, prod, or a .toml file of your own"
    )
    env_parent.add_argument(
        "--root", required=True, help="folder for the environment's relative locations"
    )
    publish_parent = argparse.ArgumentParser(add_help=False, parents=[env_parent])
    publish_parent.add_argument(
        "--data-dir",
        help="folder of the input tables that the environment does not place",
    )

    parser = argparse.ArgumentParser(prog="readerpulse", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="describe every job").set_defaults(
        action=_list_jobs
    )

    run = commands.add_parser(
        "run", parents=[publish_parent], help="publish all tables for one run date"
    )
    run.add_argument("run_date", type=date.fromisoformat)
    run.set_defaults(action=_run_weekly)

    backfill = commands.add_parser(
        "backfill",
        parents=[publish_parent],
        help="build some run dates anew in both histories",
    )
    backfill.add_argument("run_dates", type=date.fromisoformat, nargs="+")
    backfill.set_defaults(action=_backfill)

    sync = commands.add_parser(
        "sync",
        parents=[publish_parent],
        help="repair dates on which the histories disagree",
    )
    sync.add_argument(
        "run_date",
        type=date.fromisoformat,
        help="the run that the extracts should show",
    )
    sync.set_defaults(action=_sync)

    refresh = commands.add_parser(
        "refresh",
        parents=[env_parent],
        help="add a finished run to the dashboard views",
    )
    refresh.add_argument("run_date", type=date.fromisoformat)
    refresh.set_defaults(
        action=lambda options: refresh_dashboard(_warehouse(options), options.run_date)
    )

    erase = commands.add_parser(
        "erase", parents=[env_parent], help="remove customers from all published tables"
    )
    erase.add_argument("ids", help="Parquet table with a column userid")
    erase.set_defaults(action=_erase)

    load = commands.add_parser(
        "load", help="load delivered daily CSV shards into a dated Parquet table"
    )
    load.add_argument("table", choices=sorted(SHARD_PREFIXES))
    load.add_argument("first_day", type=date.fromisoformat)
    load.add_argument("last_day", type=date.fromisoformat)
    load.add_argument("--shard-dir", required=True)
    load.add_argument("--table-dir", required=True)
    load.set_defaults(action=_load)

    job = commands.add_parser(
        "job", parents=[input_parent], help="run one job and show or save its result"
    )
    job.add_argument("name", choices=sorted(find_jobs()), metavar="name")
    job.add_argument(
        "--run-date", type=date.fromisoformat, help="required for a job that has one"
    )
    job.add_argument(
        "--published-dir",
        help="start from the tables that the weekly run has published here",
    )
    job.add_argument(
        "--output-dir", help="where a job that publishes tables keeps them"
    )
    job.add_argument("--save", help="new folder for the result, as Parquet")
    job.set_defaults(action=_run_job)

    stream = commands.add_parser(
        "stream", parents=[input_parent], help="follow the feeds in a landing folder"
    )
    stream.add_argument("name", choices=sorted(STREAMS))
    stream.add_argument(
        "--landing-dir", required=True, help="folder with one subfolder per feed"
    )
    stream.add_argument(
        "--output-dir",
        required=True,
        help="folder for the stream's tables and checkpoint",
    )
    stream.add_argument(
        "--interval", help="such as '1 hour'; without it, stop when caught up"
    )
    stream.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="the run that live_bins compares with",
    )
    stream.set_defaults(action=_run_stream)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    jobs = sorted(find_jobs().items())
    print(
        "\n".join(
            f"{name:30} {inspect.getdoc(job).splitlines()[0]}" for name, job in jobs
        )
    )


def _run_weekly(options: argparse.Namespace) -> None:
    settings = _resolve_settings(options)
    published_counts(
        run_week(build_session(), options.data_dir, settings, options.run_date)
    ).show()


def _backfill(options: argparse.Namespace) -> None:
    rebuild_runs(
        _build_inputs(options),
        _warehouse(options),
        options.run_dates,
        _resolve_settings(options).legacy_faults,
    )


def _sync(options: argparse.Namespace) -> None:
    report = sync_histories(
        _build_inputs(options),
        _warehouse(options),
        options.run_date,
        _resolve_settings(options).legacy_faults,
    )
    report.orderBy("period_current").show(report.count())


def _erase(options: argparse.Namespace) -> None:
    counts = erase_readers(
        _warehouse(options), build_session().read.parquet(options.ids)
    )
    counts.orderBy("table_name", "period_current").show(counts.count())


def _load(options: argparse.Namespace) -> None:
    date_range = options.first_day, options.last_day
    load_shards(
        build_session(),
        options.shard_dir,
        options.table_dir,
        *date_range,
        options.table,
    )


def _run_job(options: argparse.Namespace) -> None:
    job = find_jobs()[options.name]
    kwargs = _validate_job_options(options, job, "run_date", "output_dir")
    if "run_dates" in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.name} takes several dates; use the backfill command"
        )
    spark = build_session(
        options=(
            {PUBLISHED_DIR_SETTING: options.published_dir}
            if options.published_dir
            else None
        )
    )
    result = job(spark, options.data_dir, **kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def _run_stream(options: argparse.Namespace) -> None:
    job_class = STREAMS[options.name]
    kwargs = _validate_job_options(options, job_class, "run_date")
    job = job_class(
        Inputs(build_session(), options.data_dir), options.output_dir, **kwargs
    )
    job.start(options.landing_dir, options.interval).awaitTermination()


def _resolve_settings(options: argparse.Namespace) -> Settings:
    try:
        return load_settings(options.environment, options.root)
    except ValueError as error:
        raise SystemExit(str(error)) from error


def _build_inputs(options: argparse.Namespace) -> Inputs:
    return Inputs(
        build_session(), options.data_dir, sources=_resolve_settings(options).sources
    )


def _warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), _resolve_settings(options).output_dir)


def _validate_job_options(
    options: argparse.Namespace, target: Callable, *option_names: str
) -> dict[str, object]:
    """Return the supplied options as kwargs. Exit if ``target`` does not accept one or its run date is missing."""
    kwargs = {
        name: getattr(options, name) for name in option_names if getattr(options, name)
    }
    parameters = inspect.signature(target).parameters
    for name in kwargs:
        if name not in parameters:
            raise SystemExit(f"{options.name} does not take --{name.replace('_', '-')}")
    if "run_date" in parameters and "run_date" not in kwargs:
        raise SystemExit(f"{options.name} needs --run-date")
    return kwargs
