"""Run a credit risk job on Spark."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import RiskloomError
from riskloom.models.classifiers import CANDIDATES, BoostedTrees
from riskloom.models.fitting import standard_features
from riskloom.models.linear import PRODUCTION
from riskloom.models.registry import ModelRegistry
from riskloom.models.validation import build_boosting_grid
from riskloom.operators.customers import build_customer_features
from riskloom.operators.labels import RiskRule, class_distribution, risk_labels
from riskloom.plans import explore, ingest, label, load, prepare, refresh, serve, train
from riskloom.plans.all_columns import ingest_all_columns, profile_all_columns
from riskloom.plans.backtest import backtest
from riskloom.plans.inputs import (
    is_text_feed,
    load_accounts,
    load_lines,
    load_transactions,
    typed,
)
from riskloom.plans.payment_model import serve_payment_model, train_payment_model
from riskloom.queries.catalog import catalog
from riskloom.session import build_session
from riskloom.storage.editions import publish_table
from riskloom.storage.scratch import scratch_path, stage
from riskloom.streaming import jobs

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]

_ARGUMENT_SPECS = {
    "exports": dict(help="folder of CSV exports, or a Parquet table of their lines"),
    "feed": dict(
        help="Parquet table of raw transactions, with record_id and text fields"
    ),
    "transactions": dict(
        help="Parquet, CSV, or the output folder of explore or ingest"
    ),
    "requests": dict(help="Parquet table of logged scoring requests"),
    "source": dict(help="folder in which Parquet files arrive"),
    "registry": dict(help="folder of trained models"),
    "model_store": dict(
        help="a registry, or a folder with model_versions and model_terms"
    ),
    "run_id": dict(help="a run saved in the registry"),
    "output": dict(help="folder to write to"),
    "name": dict(choices=catalog(), metavar="name", help="one of: %(choices)s"),
    "data_dir": dict(help="folder of <table>.parquet"),
    "--output": dict(help="folder to write the whole result to"),
    "--accounts": dict(help="CSV account table, or the output folder of explore"),
    "--history": dict(help="transactions from which known customers are scored"),
    "--features": dict(help="instead of --history, the output of stream-features"),
    "--split-csv": dict(
        action="store_true", help="split large CSV files; no field spans lines"
    ),
    "--single-line": dict(
        action="store_true", help="no field spans lines, which reads faster"
    ),
    "--strict": dict(action="store_true", help="fail on an unreadable time"),
    "--as-of": dict(
        type=datetime.fromisoformat, help="UTC time that recency runs to (now)"
    ),
    "--recency-limit": dict(type=int, help="high-risk above this many idle days (90)"),
    "--frequency-limit": dict(type=int, help="high-risk below this many payments (5)"),
    "--monetary-limit": dict(type=float, help="high-risk above this total (1000)"),
    "--keep-best": dict(type=int, help="number of features to keep (all)"),
    "--experiment": dict(
        default=train.Experiment.name, help="name to record the runs under"
    ),
    "--models": dict(
        nargs="+", choices=[c.name for c in CANDIDATES], help="candidates (all)"
    ),
    "--no-folds": dict(action="store_true", help="skip cross-validation"),
    "--trees": dict(type=int, default=BoostedTrees.trees, help="trees per candidate"),
    "--max-depth": dict(
        type=int, default=BoostedTrees.max_depth, help="of the boosted trees"
    ),
    "--learning-rate": dict(
        type=float, default=BoostedTrees.learning_rate, help="of the same"
    ),
    "--depths": dict(nargs="+", type=int, default=[5, 6], help="tree depths to try"),
    "--learning-rates": dict(
        nargs="+", type=float, default=[0.1, 0.3], help="rates to try"
    ),
    "--by-segment": dict(
        action="store_true", help="learn the least engaged segment, not the rule"
    ),
    "--dates": dict(
        nargs="+", type=datetime.fromisoformat, required=True, help="past UTC times"
    ),
    "--stage": dict(default=PRODUCTION, help="stage to put the run in"),
    "--interval": dict(help="keep running, a batch per interval such as '1 minute'"),
}
_RFM_LIMIT_ARGS = ("--recency-limit", "--frequency-limit", "--monetary-limit")
_LABEL_RULE_ARGS = ("--as-of", *_RFM_LIMIT_ARGS)
_EXPORT_ARGS = ("exports", "--single-line")
_TRANSACTION_ARGS = ("transactions", "--split-csv")
_HISTORY_ARGS = ("--history", "--features")
_GRID_SEARCH_ARGS = ("--depths", "--learning-rates", "--trees")
_BOOSTING_ARGS = ("--max-depth", "--learning-rate")
_EXPERIMENT_ARGS = (
    "--experiment",
    "--models",
    "--keep-best",
    "--no-folds",
    *_BOOSTING_ARGS,
)

_commands: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the command in ``argv`` and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    try:
        args.run(
            spark or build_session(f"riskloom {args.command}", dict(args.conf)), args
        )
    except RiskloomError as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="riskloom", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_ARGUMENT_SPECS[option])
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _commands[name] = (handler, options)
        return handler

    return register


@_register_command("explore", *_EXPORT_ARGS, "output")
def _explore(spark: SparkSession, args: Namespace) -> None:
    """Profile CSV exports and write processed transactions and account metrics."""
    explore.explore_exports(_read_export_lines(spark, args), args.output)


@_register_command("profile", *_TRANSACTION_ARGS, "output")
def _profile(spark: SparkSession, args: Namespace) -> None:
    """Run the explore job on an existing transactions table."""
    explore.explore(_read_transactions(spark, args), args.output)


@_register_command("ingest", *_EXPORT_ARGS, "output")
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load new CSV exports into a typed table, rejecting files with invalid timestamps."""
    store = ingest.ExportStore(spark, args.output)
    store.ingest(_read_export_lines(spark, args))
    store.report().groupBy("accepted", "refusal").count().show()


@_register_command("ingest-all", *_EXPORT_ARGS, "output")
def _ingest_all(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files into one typed table with the union of their columns."""
    ingest_all_columns(_read_export_lines(spark, args), args.output)


@_register_command("profile-all", *_EXPORT_ARGS, "output")
def _profile_all(spark: SparkSession, args: Namespace) -> None:
    """Profile all export columns, including unknown ones, and write the full records."""
    profile_all_columns(_read_export_lines(spark, args), args.output).show()


@_register_command("load", "feed", "output", "--accounts", "--strict")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Parse a raw feed into typed columns and write the valid and rejected rows."""
    feed = spark.read.parquet(args.feed)
    loaded = load.load_feed(
        feed, scratch_path(spark, "feed"), _read_accounts(spark, args), args.strict
    )
    publish_table(loaded.transactions, f"{args.output}/transactions")
    publish_table(loaded.rejected, f"{args.output}/rejected")


@_register_command("refresh", *_TRANSACTION_ARGS, "output")
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge completed monthly loads into the stored account table."""
    store = refresh.AccountStore(spark, args.output)
    store.catch_up(_read_transactions(spark, args), datetime.now(UTC).date())


@_register_command("label", *_TRANSACTION_ARGS, "output", *_LABEL_RULE_ARGS)
def _label(spark: SparkSession, args: Namespace) -> None:
    """Label customers by recency, frequency and monetary value (RFM)."""
    transactions = load_transactions(spark, args.transactions, not args.split_csv)
    label_fn = label.label_feed if is_text_feed(transactions) else risk_labels
    publish_table(label_fn(transactions, _rule(args)), args.output)


@_register_command("segment", *_TRANSACTION_ARGS, "output", "--as-of")
def _segment(spark: SparkSession, args: Namespace) -> None:
    """Cluster customers and label the least engaged segment high-risk."""
    label.label_by_segment(
        _read_transactions(spark, args), args.output, _rule(args).as_of
    )


@_register_command(
    "prepare", *_TRANSACTION_ARGS, "output", "--keep-best", *_LABEL_RULE_ARGS
)
def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Write one labelled, preprocessed row per customer."""
    transactions = _read_transactions(spark, args)
    prepare.build_training_table(transactions, _rule(args), args.keep_best).publish(
        args.output
    )


@_register_command(
    "train",
    *_TRANSACTION_ARGS,
    "registry",
    "--accounts",
    "--by-segment",
    *_EXPERIMENT_ARGS,
    *_LABEL_RULE_ARGS,
)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and compare the candidate classifiers, saving each model and logging its run."""
    inputs = _read_transactions(spark, args), ModelRegistry(spark, args.registry)
    rule = _rule(args)
    experiment = _build_experiment(args)
    if args.by_segment:
        comparison = train.train_on_segments(*inputs, rule.as_of, experiment)
    else:
        comparison = train.train_and_compare(
            *inputs, rule, experiment, _read_accounts(spark, args)
        )
    comparison.results.show(truncate=False)


@_register_command(
    "tune",
    *_TRANSACTION_ARGS,
    "registry",
    "--experiment",
    *_GRID_SEARCH_ARGS,
    *_LABEL_RULE_ARGS,
)
def _tune(spark: SparkSession, args: Namespace) -> None:
    """Grid search boosted tree depth and learning rate; refit, save and log the best model."""
    grid = build_boosting_grid(args.depths, args.learning_rates, args.trees)
    inputs = (
        _read_transactions(spark, args),
        ModelRegistry(spark, args.registry),
        _rule(args),
    )
    train.tune_and_train(*inputs, train.Experiment(args.experiment, grid)).search.show()


@_register_command(
    "backtest", *_TRANSACTION_ARGS, "output", "--dates", *_RFM_LIMIT_ARGS
)
def _backtest(spark: SparkSession, args: Namespace) -> None:
    """Relabel and retrain as of past dates, and evaluate against subsequent defaults."""
    backtest(
        _read_transactions(spark, args), args.dates, args.output, _rule(args)
    ).show()


@_register_command("promote", "registry", "run_id", "--stage")
def _promote(spark: SparkSession, args: Namespace) -> None:
    """Register a saved run as the latest model version in a stage."""
    ModelRegistry(spark, args.registry).register(args.run_id, args.stage)


@_register_command("score", "requests", "model_store", "output", *_HISTORY_ARGS)
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score logged requests with the production model."""
    requests = spark.read.parquet(args.requests)
    serve.serve_batch(
        requests, args.model_store, args.output, _read_histories(spark, args)
    )


@_register_command(
    "retrain", *_EXPORT_ARGS, "requests", "output", *_EXPERIMENT_ARGS, *_LABEL_RULE_ARGS
)
def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Explore, train, promote the best model and score requests in one run."""
    lines = _read_export_lines(spark, args)
    requests = spark.read.parquet(args.requests)
    serve.retrain_and_serve(
        lines, requests, args.output, _rule(args), _build_experiment(args)
    )


@_register_command(
    "score-payments", *_TRANSACTION_ARGS, "requests", "registry", "output"
)
def _score_payments(spark: SparkSession, args: Namespace) -> None:
    """Train and save a payment-level default risk model, then score requests with it."""
    registry = ModelRegistry(spark, args.registry)
    run_id = train_payment_model(_read_transactions(spark, args), registry)
    serve_payment_model(
        spark.read.parquet(args.requests), registry, run_id, args.output
    )


@_register_command("stream-clean", "source", "output", "--interval")
def _stream_clean(spark: SparkSession, args: Namespace) -> None:
    """Parse a streaming raw feed into typed columns."""
    jobs.clean_feed(spark, args.source, args.output, args.interval).finish()


@_register_command("stream-labels", "source", "output", "--interval", *_LABEL_RULE_ARGS)
def _stream_labels(spark: SparkSession, args: Namespace) -> None:
    """Update customer labels from a stream of transactions."""
    stream = jobs.maintain_labels(
        spark, args.source, args.output, _rule(args), args.interval
    )
    class_distribution(stream.finish().read()).show()


@_register_command("stream-features", "source", "output", "--interval")
def _stream_features(spark: SparkSession, args: Namespace) -> None:
    """Update customer features from a stream of transactions."""
    jobs.maintain_features(spark, args.source, args.output, args.interval).finish()


@_register_command(
    "stream-score", "source", "model_store", "output", "--interval", *_HISTORY_ARGS
)
def _stream_score(spark: SparkSession, args: Namespace) -> None:
    """Score a stream of requests."""
    jobs.serve_requests(
        spark,
        args.source,
        args.output,
        args.model_store,
        _read_histories(spark, args),
        args.interval,
    ).finish()


@_register_command("stream-monitor", "source", "model_store", "output", "--interval")
def _stream_monitor(spark: SparkSession, args: Namespace) -> None:
    """Maintain an hourly summary of a stream of requests."""
    jobs.monitor_requests(
        spark, args.source, args.output, args.model_store, args.interval
    ).finish()


@_register_command("query", "name", "data_dir", "--output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of the standard tables."""
    result = catalog()[args.name](spark, args.data_dir)
    (publish_table(result, args.output) if args.output else result).show()


def _read_export_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    return load_lines(spark, args.exports, not args.single_line)


def _read_transactions(spark: SparkSession, args: Namespace) -> DataFrame:
    return typed(load_transactions(spark, args.transactions, not args.split_csv))


def _read_accounts(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return load_accounts(spark, args.accounts) if args.accounts else None


def _read_histories(spark: SparkSession, args: Namespace) -> DataFrame | None:
    if args.features:
        return stage(jobs.read_features(spark, args.features))
    if args.history:
        return stage(
            build_customer_features(typed(load_transactions(spark, args.history)))
        )
    return None


def _rule(args: Namespace) -> RiskRule:
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(RiskRule)
    }
    return RiskRule(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _build_experiment(args: Namespace) -> train.Experiment:
    boosted_trees = BoostedTrees(
        max_depth=args.max_depth, learning_rate=args.learning_rate
    )
    candidates = [
        boosted_trees if c.name == boosted_trees.name else c for c in CANDIDATES
    ]
    return train.Experiment(
        args.experiment,
        [c for c in candidates if not args.models or c.name in args.models],
        standard_features(args.keep_best),
        cross_validation=not args.no_folds,
    )
