"""Run the lead scoring jobs and queries."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from leadrank.domain import DateRange
from leadrank.jobs import calling, daily, features, intake, modelling, streams
from leadrank.model import ModelSettings, ModelStore, PropensityModel, TooFewExamples
from leadrank.operators.vocabulary import DEFAULT_VOCABULARY
from leadrank.plans.catalog import discover_queries
from leadrank.session import build_session
from leadrank.sources.dated_table import PartitionNotFoundError
from leadrank.sources.inputs import INPUT_FORMATS, ValidatedInputs, Inputs
from leadrank.sources.outputs import CALL_LIST, Outputs
from leadrank.streaming.arrivals import run_stream_job

Command = Callable[[SparkSession, Namespace], None]

# Streaming job factories by name. Each takes the static inputs, the outputs and the run date.
STREAMS = {
    "event-landing": lambda inputs, outputs, run_date: streams.event_landing(outputs),
    "behavior-snapshot": streams.behavior_snapshot,
    "engagement-surges": lambda inputs, outputs, run_date: streams.engagement_surges(
        outputs
    ),
    "hot-lead-calls": lambda inputs, outputs, run_date: streams.hot_lead_calls(outputs),
    "staged-scores": lambda inputs, outputs, run_date: streams.staged_scores(outputs),
    "latest-scores": lambda inputs, outputs, run_date: streams.latest_scores(outputs),
    "customer-winners": lambda inputs, outputs, run_date: streams.customer_winners(
        inputs, outputs
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name:29} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("leadrank").setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except (
        FileExistsError,
        FileNotFoundError,
        PartitionNotFoundError,
        TooFewExamples,
    ) as error:
        raise SystemExit(f"leadrank {options.command}: {error}") from error


def _run_daily(spark: SparkSession, options: Namespace) -> None:
    """Publish the behaviour snapshot, the staged scores and the call list."""
    daily.run_daily(
        spark,
        options.input,
        options.output,
        options.date,
        **_get_daily_options(options),
    )


def _run_daily_with_model(spark: SparkSession, options: Namespace) -> None:
    """Run the daily job with scores from a newly trained or saved model."""
    daily.run_daily_with_model(
        spark,
        options.input,
        options.output,
        options.date,
        settings=options.settings,
        model_path=options.model,
        model_version=options.model_version,
        **_get_daily_options(options),
    )


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train and save a model, and print its thresholds."""
    inputs = _create_inputs(spark, options)
    n_flags = options.fit_vocabulary
    vocabulary = (
        features.fit_vocabulary(inputs, n_flags) if n_flags else DEFAULT_VOCABULARY
    )
    matrix = features.build_matrix(inputs, options.date, vocabulary=vocabulary)
    model = modelling.train_and_save(
        matrix, options.model, options.settings, vocabulary
    )
    print(json.dumps(asdict(model.thresholds)))


def _retrain(spark: SparkSession, options: Namespace) -> None:
    """Train a new model version on the leads and lead files, promote it and print its path."""
    retrain_kwargs = {
        "settings": options.settings,
        "input_format": options.input_format,
    }
    paths = options.input, options.models
    modelling.retrain(spark, *paths, options.date, options.version, **retrain_kwargs)
    print(ModelStore(spark, options.models).path(options.version))


def _evaluate(spark: SparkSession, options: Namespace) -> None:
    """Print a saved model's ranking metrics on the labelled input leads."""
    model = PropensityModel.load(spark, options.model)
    inputs = _create_inputs(spark, options)
    matrix = features.build_matrix(inputs, options.date, vocabulary=model.vocabulary)
    print(json.dumps(model.evaluate(matrix).first().asDict()))


def _publish_features(spark: SparkSession, options: Namespace) -> None:
    """Publish the four feature tables for a date, or backfill a range of dates."""
    dates = DateRange(options.since or options.date, options.date)
    features.refresh_feature_store(
        _create_inputs(spark, options), _create_outputs(spark, options), dates
    )


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export a published call list as CSV files for the CRM and print the output path."""
    outputs = _create_outputs(spark, options)
    path = outputs.fresh_path("crm_export", options.date)
    calling.export_call_list(outputs.dated(CALL_LIST).read(options.date), path)
    print(path)


def _sync_queue(spark: SparkSession, options: Namespace) -> None:
    """Sync the stored CRM queue with a published call list and print the change set's path."""
    outputs = _create_outputs(spark, options)
    path = outputs.fresh_path("queue_changes", options.date)
    call_list = outputs.dated(CALL_LIST).read(options.date)
    calling.sync_queue(calling.queue_table(outputs), call_list, path)
    print(path)


def _upsert_leads(spark: SparkSession, options: Namespace) -> None:
    """Upsert lead CSV lines into the lead table, seeding it from the input leads on first use."""
    inputs = _create_inputs(spark, options)
    table = intake.lead_table(_create_outputs(spark, options))
    intake.seed_lead_table(table, inputs.leads)
    intake.upsert_lead_lines(table, inputs.csv_lines)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the files that have arrived since it last ran."""
    outputs = _create_outputs(spark, options)
    job = STREAMS[options.name](_create_inputs(spark, options), outputs, options.date)
    scope = options.date if options.name == "behavior-snapshot" else "all-dates"
    checkpoint = outputs.path(f"checkpoints/{options.name}/{scope}")
    run_stream_job(spark, job, options.landing, checkpoint, options.every)


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query, and show its first rows or save it as Parquet."""
    query = discover_queries()[options.name]
    query_params = inspect.signature(query).parameters
    date_kwargs = {}
    if "run_date" in query_params:
        date_kwargs["run_date"] = options.date
    if "run_dates" in query_params:
        date_kwargs["run_dates"] = DateRange.of(options.date).reaching_back(
            options.days - 1
        )
    result = query(spark, options.input, **date_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


def _create_inputs(spark: SparkSession, options: Namespace) -> Inputs:
    return ValidatedInputs(spark, options.input, options.input_format)


def _create_outputs(spark: SparkSession, options: Namespace) -> Outputs:
    return Outputs(spark, options.output, options.database)


def _get_daily_options(options: Namespace) -> dict[str, object]:
    names = ("input_format", "database", "learn_call_windows")
    return {name: getattr(options, name) for name in names}


def _parse_model_settings(text: str) -> ModelSettings:
    try:
        return ModelSettings(**json.loads(text))
    except (TypeError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error


def _build_shared_option(*flags: str, **kwargs: object) -> ArgumentParser:
    """Build a parent parser for an option shared by several subcommands."""
    parent_parser = ArgumentParser(add_help=False)
    parent_parser.add_argument(*flags, **kwargs)
    return parent_parser


def _build_parser() -> ArgumentParser:
    today = datetime.now(UTC).date()
    date_opt = _build_shared_option(
        "--date", type=date.fromisoformat, default=today, help="default: today in UTC"
    )
    input_opt = _build_shared_option(
        "--input", required=True, help="folder or database of the input tables"
    )
    read_opts = [
        input_opt,
        _build_shared_option(
            "--input-format", choices=INPUT_FORMATS, default="parquet"
        ),
    ]
    write_opts = [
        _build_shared_option(
            "--output", required=True, help="folder of the published tables and files"
        ),
        _build_shared_option(
            "--database", help="also register the dated tables in this catalog database"
        ),
    ]
    settings_opt = _build_shared_option(
        "--settings", type=_parse_model_settings, help='JSON, such as {"max_depth": 4}'
    )
    windows_opt = _build_shared_option(
        "--learn-call-windows", action="store_true", help="learn when leads answer"
    )

    parser = ArgumentParser(prog="leadrank", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, parents=[date_opt, *parents]
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("daily", _run_daily, *read_opts, *write_opts, windows_opt)
    with_model = add_command(
        "daily-with-model",
        _run_daily_with_model,
        *read_opts,
        *write_opts,
        windows_opt,
        settings_opt,
    )
    with_model.add_argument(
        "--model", help="score with this saved model instead of training"
    )
    with_model.add_argument("--model-version", default=modelling.FIRST_VERSION)
    train = add_command("train", _train, *read_opts, settings_opt)
    train.add_argument("--model", required=True, help="new folder to save the model in")
    train.add_argument(
        "--fit-vocabulary", type=int, metavar="N", help="flag the N commonest codes"
    )
    retrain = add_command("retrain", _retrain, *read_opts, settings_opt)
    retrain.add_argument(
        "--models", required=True, help="folder that holds all versions"
    )
    retrain.add_argument("--version", required=True, help="name of the new version")
    add_command("evaluate", _evaluate, *read_opts).add_argument(
        "--model", required=True
    )
    add_command("features", _publish_features, *read_opts, *write_opts).add_argument(
        "--since", type=date.fromisoformat
    )
    add_command("export", _export, *write_opts)
    add_command("sync-queue", _sync_queue, *write_opts)
    add_command("upsert-leads", _upsert_leads, *read_opts, *write_opts)
    stream = add_command("stream", _run_stream, *read_opts, *write_opts)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help="holds a folder per arriving table"
    )
    stream.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )
    query = add_command("query", _run_query, input_opt)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument(
        "--days", type=int, default=10, help="run dates of a query over a range"
    )
    query.add_argument("--save", help="new folder for the result")
    subparsers.add_parser("queries", help="List the named queries.")
    return parser
