"""Weekly retail demand analytics and forecasting on Apache Spark."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import STANDARD_FEATURES, ModelConfig
from shelfcast.models.runs import RunStore
from shelfcast.models.training import parse_model_config
from shelfcast.models.tuning import sweep
from shelfcast.operators.incremental import compact
from shelfcast.plans.catalog import JOBS, STREAMS
from shelfcast.plans.staged import RawFiles, forecast_from_files, split_from_files
from shelfcast.quality.deliveries import validate_delivery
from shelfcast.session import build_session
from shelfcast.sources.files import join_path
from shelfcast.sources.stages import save_table
from shelfcast.sources.transaction_files import read_numbered_lines
from shelfcast.sources.weekly_table import WeeklyTable
from shelfcast.streaming.ingest import ingest_files
from shelfcast.streaming.runtime import Progress

_ARGUMENTS = {
    "config": {"help": "JSON file that names the files, the features and the model"},
    "table": {"help": "folder of an updatable table, such as OUT/current_demand"},
    "--data": {"required": True, "help": "folder of raw Parquet tables"},
    "--inbox": {"required": True, "help": "folder in which files land"},
    "--out": {"required": True, "help": "folder for tables and models"},
    "--save": {"metavar": "PATH", "help": "write the result here as Parquet"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "OPTION=VALUE",
        "help": "job option",
    },
    "--resume": {"action": "store_true", "help": "reuse finished stages"},
    "--run-id": {"help": "score with this run's saved model instead of fitting"},
    "--every": {"help": 'keep running at an interval such as "5 minutes"'},
    "--files-per-batch": {
        "type": int,
        "help": "take at most this many files at a time",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    arguments.command(arguments)


def _list_jobs(arguments: argparse.Namespace) -> None:
    """List the batch and streaming jobs."""
    for command, jobs in (("run", JOBS), ("stream", STREAMS)):
        for name, job in jobs.items():
            print(f"{command} {name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run a batch job and show the first rows, or write the full result to --save."""
    job = JOBS[arguments.job]
    options = _parse_job_options(job, arguments)
    result = job(_get_session(arguments), arguments.data, **options)
    if arguments.save:
        save_table(result, arguments.save)
    else:
        result.show(truncate=False)


def _forecast(arguments: argparse.Namespace) -> None:
    """Run the end-to-end forecast pipeline on CSV files, using a JSON config."""
    job_kwargs, _ = _load_job_config(arguments)
    forecast = forecast_from_files(
        _get_session(arguments), **job_kwargs, run_id=arguments.run_id
    )
    print(f"Mean squared error: {forecast.mse}")


def _sweep(arguments: argparse.Namespace) -> None:
    """Track a run per parameter set under "sweep" in a JSON config (default: the model params)."""
    kwargs, parameter_sets = _load_job_config(arguments)
    spark = _get_session(arguments)
    store = RunStore(spark, arguments.out)
    runs = sweep(
        store, split_from_files(spark, **kwargs), kwargs["model_config"], parameter_sets
    )
    _show_runs(store.runs(runs))


def _list_runs(arguments: argparse.Namespace) -> None:
    """Show the runs tracked in OUT, lowest error first."""
    _show_runs(RunStore(_get_session(arguments), arguments.out).runs())


def _validate(arguments: argparse.Namespace) -> None:
    """Validate all files in the inbox and write each line to OUT/valid or OUT/quarantine."""
    lines = read_numbered_lines(_get_session(arguments), arguments.inbox)
    validate_delivery(lines, arguments.out).summary().groupBy("verdict").sum(
        "line_count"
    ).show()


def _stream(arguments: argparse.Namespace) -> None:
    """Incrementally update a table from Parquet files that land in the inbox."""
    job_factory = STREAMS[arguments.job]
    options = _parse_job_options(job_factory, arguments)
    job = job_factory(_get_session(arguments), arguments.data, **options)
    job.start(
        arguments.inbox, arguments.every, arguments.files_per_batch
    ).awaitTermination()


def _ingest(arguments: argparse.Namespace) -> None:
    """Append transaction CSV files that land in an inbox to OUT/transaction_lines.parquet."""
    ingest_files(
        _get_session(arguments),
        arguments.inbox,
        join_path(arguments.out, "transaction_lines.parquet"),
        Progress(join_path(arguments.out, "ingest_progress"), arguments.every),
        files_per_batch=arguments.files_per_batch,
    ).awaitTermination()


def _compact(arguments: argparse.Namespace) -> None:
    """Compact a table by merging its updates. Run only when no job is writing to the table."""
    compact(WeeklyTable.open(_get_session(arguments), arguments.table))


def _get_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(arguments.master)


def _show_runs(runs: DataFrame) -> None:
    summary_df = runs.select(
        "run_id", "recorded_at", "model", "mse", "baseline_mse", "params"
    )
    summary_df.orderBy(runs["mse"].asc_nulls_last()).show(100, truncate=False)


def _load_job_config(
    arguments: argparse.Namespace,
) -> tuple[dict[str, Any], list[dict]]:
    """Load the staged job's keyword arguments and the sweep parameter sets from the JSON config."""
    config = json.loads(Path(arguments.config).read_text(encoding="utf-8"))
    unknown_keys = set(config) - {"files", "features", "model", "sku_limit", "sweep"}
    if unknown_keys:
        raise SystemExit(f"Unknown keys in {arguments.config}: {sorted(unknown_keys)}")
    model_config = ModelConfig.of(config.get("model", {}))
    parameter_sets = config.get("sweep", [model_config.params])
    for params in parameter_sets:
        parse_model_config(model_config.with_params(params))
    job_kwargs = {
        "files": RawFiles(**config["files"]),
        "out_dir": arguments.out,
        "feature_config": config.get("features", STANDARD_FEATURES),
        "model_config": model_config,
        "sku_limit": config.get("sku_limit"),
        "resume": arguments.resume,
    }
    return job_kwargs, parameter_sets


def _parse_job_options(job: Callable, arguments: argparse.Namespace) -> dict[str, Any]:
    """Build the job's keyword arguments. Values are parsed as JSON, except for string options."""
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    options = {"out_dir": arguments.out} if parameters.pop("out_dir", None) else {}
    for setting in arguments.set:
        name, _, raw_value = setting.partition("=")
        if name not in parameters:
            raise SystemExit(
                f"{job.__name__} has no option {name!r}; it has {sorted(parameters)}"
            )
        is_string = isinstance(parameters[name].default, (str, type(None)))
        options[name] = raw_value if is_string else json.loads(raw_value)
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        return subparser

    add_command("list", _list_jobs)
    run = add_command("run", _run, "--data", "--set", "--save")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--out", help=_ARGUMENTS["--out"]["help"])
    add_command("forecast", _forecast, "config", "--out", "--resume", "--run-id")
    add_command("sweep", _sweep, "config", "--out", "--resume")
    add_command("runs", _list_runs, "--out")
    add_command("validate", _validate, "--inbox", "--out")
    add_command("compact", _compact, "table")
    trigger_options = ("--every", "--files-per-batch")
    add_command("ingest", _ingest, "--inbox", "--out", *trigger_options)
    stream = add_command(
        "stream", _stream, "--data", "--inbox", "--out", "--set", *trigger_options
    )
    stream.add_argument("job", choices=STREAMS, metavar="JOB")
    return parser
