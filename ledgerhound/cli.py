"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.jobs import analysis, scoring, training
from ledgerhound.jobs.history import FeatureStore, HistoryStore
from ledgerhound.jobs.study import run_study
from ledgerhound.jobs.training import TrainingSet
from ledgerhound.jobs.tuning import tune
from ledgerhound.models.boosting import Boosting
from ledgerhound.models.classifier import Forest
from ledgerhound.models.scoring import load_model, score_transactions
from ledgerhound.models.tuning import sample_random_settings
from ledgerhound.operators.features import DEFAULT_WINDOW_SIZE, engineer_features
from ledgerhound.plans.catalog import all_queries
from ledgerhound.schema import DEFAULT_SEED, FEED, SCORES
from ledgerhound.session import build_session
from ledgerhound.sources.sinks import write_csv
from ledgerhound.sources.transactions import load_transactions
from ledgerhound.streaming import accounts, monitors
from ledgerhound.streaming.arrivals import parquet_stream
from ledgerhound.streaming.folder import watch_folder
from ledgerhound.streaming.subsample import IncrementalSubsample

log = logging.getLogger(__name__)

_STREAMS = {
    "step-share": monitors.StepFraudShare,
    "sender-profiles": monitors.SenderProfiles,
    "sender-velocity": monitors.SenderVelocity,
    "daily-confusion": monitors.DailyConfusion,
    "subsample": IncrementalSubsample,
}
_STREAMS_WITH_HISTORY = {
    "sender-zscores": accounts.SenderZScores,
    "perpetrator-alerts": accounts.PerpetratorAlerts,
    "fraud-recipients": accounts.FraudRecipients,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return 0 on success or 1 on invalid input."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__}")
        return 0
    handlers = [
        logging.StreamHandler(),
        *([logging.FileHandler(args.log_file)] if args.log_file else []),
    ]
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    logging.getLogger("ledgerhound").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _run_profile(spark: SparkSession, args: Namespace) -> None:
    """Profile a transaction table."""
    _show_report(
        analysis.profile_transactions(load_transactions(spark, args.input), args.output)
    )


def _run_explore(spark: SparkSession, args: Namespace) -> None:
    """Compare fraud with non-fraud."""
    _show_report(
        analysis.write_fraud_analysis(load_transactions(spark, args.input), args.output)
    )


def _run_subsample(spark: SparkSession, args: Namespace) -> None:
    """Write every fraud and a fraction of the non-frauds."""
    analysis.prepare_subsample(
        load_transactions(spark, args.input), args.output, args.fraction, seed=args.seed
    )


def _run_features(spark: SparkSession, args: Namespace) -> None:
    """Write the transactions with their sender features."""
    features = engineer_features(
        load_transactions(spark, args.input), args.window_size, ordered=args.ordered
    )
    write_csv(features, args.output, "features")


def _run_train(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save boosted trees."""
    params = Boosting(args.learning_rate, args.depth, args.trees, seed=args.seed)
    training.train_boosted_model(_load_training_set(spark, args), args.output, params)


def _run_train_forest(spark: SparkSession, args: Namespace) -> None:
    """Train and evaluate a class-balanced random forest."""
    params = Forest(args.trees, args.depth, seed=args.seed)
    training.train_random_forest(
        load_transactions(spark, args.input), args.output, params
    )


def _run_tune(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate boosted-tree settings."""
    _show_report(
        tune(
            _load_training_set(spark, args),
            args.output,
            sample_random_settings(args.trials, args.seed),
            seed=args.seed,
        ).trials
    )


def _run_study(spark: SparkSession, args: Namespace) -> None:
    """Profile, explore, train, evaluate, tune and save in one run."""
    _show_report(
        run_study(
            load_transactions(spark, args.input),
            args.output,
            sample_random_settings(args.trials),
        )
    )


def _run_score(spark: SparkSession, args: Namespace) -> None:
    """Score a transaction table, batch by batch if it has a batch_id."""
    model = load_model(spark, args.model)
    transactions = load_transactions(spark, args.input, labelled=False)
    if scoring.BATCH in transactions.columns:
        scoring.score_batches(transactions, model, args.output)
    else:
        write_csv(score_transactions(transactions, model), args.output, "predictions")


def _run_watch(spark: SparkSession, args: Namespace) -> None:
    """Score the CSV files that land in a folder, until interrupted."""
    watch_folder(
        spark, args.input, args.model, args.output, None if args.once else args.every
    )


def _run_update(spark: SparkSession, args: Namespace) -> None:
    """Upsert delivered transactions into the stored history and refresh its stored features."""
    history = load_transactions(spark, args.history)
    updates = load_transactions(spark, args.input)
    history_store = HistoryStore(spark, args.output)
    feature_store = FeatureStore(spark, args.output)
    history_store.start_from(history)
    history_store.merge(updates)
    feature_store.start_from(history)
    feature_store.refresh(updates)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a streaming job's tables up to date as Parquet files land in a folder, until interrupted."""
    if args.job in _STREAMS:
        job = _STREAMS[args.job](spark, args.output)
    elif args.history:
        job = _STREAMS_WITH_HISTORY[args.job](
            spark, args.output, load_transactions(spark, args.history)
        )
    else:
        raise ValueError(f"The job {args.job} needs --history")
    schema = SCORES if isinstance(job, monitors.DailyConfusion) else FEED
    job.run(
        parquet_stream(spark, args.input, schema, job.max_batch_bytes),
        None if args.once else args.every,
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a data folder and write its result, beside its own reports and tables."""
    query = all_queries()[args.name]
    options = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    write_csv(query(spark, args.input, **options), args.output, args.name)


def _load_training_set(spark: SparkSession, args: Namespace) -> TrainingSet:
    return TrainingSet.prepare(
        load_transactions(spark, args.input), args.window_size, args.seed
    )


def _show_report(report: DataFrame) -> None:
    report.show(100, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="ledgerhound", description="Find fraud in payment transactions with Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default the one that spark-submit names, or local",
    )
    parser.add_argument("--log-file", help="also write the log to this file")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("queries", help="List the ready-made queries.")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        input_description: str = ".csv or .parquet table",
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help=f"the {input_description} to read"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder to write into"
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("profile", _run_profile)
    add_command("explore", _run_explore)
    subsample_parser = add_command("subsample", _run_subsample)
    features_parser = add_command("features", _run_features)
    train_parser = add_command("train", _run_train)
    forest_parser = add_command("train-forest", _run_train_forest)
    tune_parser = add_command("tune", _run_tune)
    study_parser = add_command("study", _run_study)
    score_parser = add_command("score", _run_score)
    watch_parser = add_command("watch", _run_watch, input_description="watched folder")
    update_parser = add_command(
        "update", _run_update, input_description="table of delivered transactions"
    )
    stream_parser = add_command(
        "stream", _run_stream, input_description="folder of Parquet deliveries"
    )
    query_parser = add_command("query", _run_query, input_description="data folder")

    subsample_parser.add_argument(
        "--fraction", type=float, default=0.1, help="share of the non-frauds to keep"
    )
    features_parser.add_argument(
        "--ordered", action="store_true", help="sort by sender and then by time"
    )
    train_parser.add_argument(
        "--learning-rate", type=float, default=Boosting.learning_rate
    )
    train_parser.add_argument("--trees", type=int, default=Boosting.n_estimators)
    train_parser.add_argument("--depth", type=int, default=Boosting.max_depth)
    forest_parser.add_argument("--trees", type=int, default=Forest.trees)
    forest_parser.add_argument("--depth", type=int, default=Forest.max_depth)
    update_parser.add_argument(
        "--history", required=True, help="the table that the first run starts from"
    )
    stream_parser.add_argument("job", choices=[*_STREAMS, *_STREAMS_WITH_HISTORY])
    stream_parser.add_argument(
        "--history",
        help=f"the labelled history, for {', '.join(_STREAMS_WITH_HISTORY)}",
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the queries command"
    )
    for subparser in tune_parser, study_parser:
        subparser.add_argument(
            "--trials", type=int, default=10, help="settings to try; 72 is all of them"
        )
    for subparser in features_parser, train_parser, tune_parser:
        subparser.add_argument(
            "--window-size",
            type=int,
            default=DEFAULT_WINDOW_SIZE,
            help="rows in the recent count",
        )
    for subparser in subsample_parser, train_parser, forest_parser, tune_parser:
        subparser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    for subparser in score_parser, watch_parser:
        subparser.add_argument(
            "--model",
            required=True,
            help="a saved model folder, or a .parquet table of leaves",
        )
    for subparser in watch_parser, stream_parser:
        subparser.add_argument(
            "--every", default="10 seconds", help="how often to look for new files"
        )
        subparser.add_argument(
            "--once",
            action="store_true",
            help="handle the files that are there, then stop",
        )
    return parser
