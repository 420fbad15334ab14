"""Command-line interface: one subcommand per batch job, plus ``query`` for named queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cohortflow import defaults
from cohortflow.learning.gradient import ConvergenceError
from cohortflow.learning.sgd import BaggingConfig, SgdConfig
from cohortflow.learning.tasks.passes import PENALTIES
from cohortflow.operators.timeline import StudyWindow
from cohortflow.plans.deliveries import QUARANTINE, ingest_events
from cohortflow.plans.evaluation import run_evaluate_ensemble, run_evaluate_models
from cohortflow.plans.features import run_feature_etl
from cohortflow.plans.prediction import (
    run_backtest,
    run_mortality_prediction,
    run_patient_scoring,
    run_train_from_history,
)
from cohortflow.plans.selection import run_ensemble_versus_single, run_select_penalty
from cohortflow.plans.statistics import run_cohort_report, run_cohort_statistics
from cohortflow.plans.training import (
    METHODS,
    infer_n_features,
    run_train_ensemble,
    run_train_model,
)
from cohortflow.queries import all_queries
from cohortflow.session import build_session
from cohortflow.sources.delimited import read_events, read_outcomes
from cohortflow.sources.parquet import load_models, load_vocabulary, save_table
from cohortflow.sources.store import TableStore
from cohortflow.sources.text import read_numbered_lines, stream_lines
from cohortflow.streaming.events import FILE_LEDGER, ingest_event_files

# Argument name -> (default, help text). Arguments with a default of None are positional.
_ARGUMENT_SPECS: dict[str, tuple[object, str]] = {
    "events": (None, "file or folder of event lines"),
    "mortality": (None, "file or folder of death notices"),
    "training": (None, "file or folder of SVMLight training lines"),
    "testing": (None, "file or folder of SVMLight testing lines"),
    "models": (None, "folder of saved models"),
    "vocabulary": (None, "the saved feature list of those models"),
    "output": (None, "folder for the results"),
    "store": (None, "folder of the tables to keep"),
    "name": (None, "one of: %(choices)s"),
    "tables": (None, "folder that holds the Parquet tables"),
    "observation_days": (
        defaults.OBSERVATION_DAYS,
        "days of history that become features",
    ),
    "prediction_days": (defaults.PREDICTION_DAYS, "days between index date and death"),
    "include_after_index": (
        False,
        "also count events after the index date (leaks the outcome)",
    ),
    "test_fraction": (defaults.TEST_FRACTION, "share of patients held out"),
    "seed": (defaults.SEED, "seed of all random draws"),
    "eta": (defaults.ETA, "step size"),
    "mu": (defaults.MU, "penalty strength"),
    "n_features": (
        0,
        "weights in a model; 0 counts the vocabulary beside the training files",
    ),
    "l2": (defaults.CONVERGED_MU, "penalty strength of a fit to the optimum"),
    "mus": (
        ",".join(map(str, defaults.CANDIDATE_MUS)),
        "penalty strengths to choose among",
    ),
    "penalty": ("l2", "kind of penalty"),
    "method": ("sgd", "how the one model is trained"),
    "members": (defaults.ENSEMBLE_SIZE, "number of models in the ensemble"),
    "ratio": (defaults.BAGGING_RATIO, "chance that a member draws a sample"),
    "quantize": (False, "round the ratio up to a multiple of 1/members"),
    "shards": (0, "tasks that train each model together, instead of one exact pass"),
    "text_ids": (False, "take patient ids as exact text instead of whole numbers"),
    "save": ("", "store the result in this Parquet folder"),
    "state": ("", "folder in which a merging or streaming query keeps its tables"),
    "interval": ("", "look for files this often, such as '1 minute', instead of once"),
}
_USER_ERRORS = (
    AnalysisException,
    FileExistsError,
    FileNotFoundError,
    ConvergenceError,
    ValueError,
)
_HISTORY_ARGS = ("events", "mortality", "text_ids")
_WINDOW_ARGS = ("observation_days", "prediction_days", "include_after_index")
_SGD_ARGS = ("eta", "mu", "n_features", "penalty")
_BAGGING_ARGS = ("members", "ratio", "seed", "quantize", "shards")


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load new event files strictly into a table store, and quarantine bad lines."""
    store = TableStore(spark, args.store)
    ingest_events(store, read_numbered_lines(spark, args.events))
    return store.read(QUARANTINE).groupBy("reason").count()


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load event files into a table store as they land, and keep a ledger per file."""
    store = TableStore(spark, args.store)
    ingest_event_files(
        stream_lines(spark, args.events), store, args.interval
    ).awaitTermination()
    return store.read(FILE_LEDGER)


def _statistics(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Describe dead and alive patients."""
    return run_cohort_statistics(spark, args.events, args.mortality, args.text_ids)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tabulate events and encounters per patient for charts."""
    return run_cohort_report(spark, args.events, args.mortality, args.text_ids)


def _features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn events into SVMLight training and testing sets."""
    paths = (args.events, args.mortality, args.output)
    window = _config_from_args(StudyWindow, args)
    samples = run_feature_etl(
        spark, *paths, window, args.test_fraction, args.seed, args.text_ids
    )
    return samples.groupBy("split").count()


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and save one logistic model."""
    method = "averaged" if args.shards and args.method == "sgd" else args.method
    params = _build_sgd_config(spark, args), method, args.shards or defaults.SHARDS
    return run_train_model(spark, args.training, args.models, *params).drop("weights")


def _train_ensemble(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and save an ensemble on random subsamples."""
    bagging = _config_from_args(BaggingConfig, args)
    sgd = _build_sgd_config(spark, args)
    return run_train_ensemble(spark, args.training, args.models, bagging, sgd).drop(
        "weights"
    )


def _select_penalty(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Choose the penalty by held-out AUC, and save the winner refitted on both sets."""
    paths = (args.training, args.testing, args.output)
    mus = list(map(float, args.mus.split(",")))
    return run_select_penalty(
        spark, *paths, mus, _resolve_n_features(spark, args)
    ).drop("eta", "weights")


def _compare_bagging(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare an ensemble with a single model, all fitted to their optimum."""
    params = (
        args.members,
        args.ratio,
        args.l2,
        _resolve_n_features(spark, args),
        args.seed,
    )
    scores = run_ensemble_versus_single(
        spark, args.training, args.testing, args.output, *params
    )
    return scores.select("single_auc", "ensemble_auc").limit(1)


def _train_from_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Go from events to one model at its optimum, saved with its feature list."""
    window = _config_from_args(StudyWindow, args)
    return run_train_from_history(
        *_read_history(spark, args), args.output, window, args.l2
    )


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the ROC curve of each saved model."""
    curves = run_evaluate_models(spark, args.models, args.testing, args.output)
    return curves.filter(curves.point == 0).select("model_id", "auc")


def _evaluate_ensemble(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the ROC curve of the saved models' mean probability."""
    curve = run_evaluate_ensemble(spark, args.models, args.testing, args.output)
    return curve.filter(curve.point == 0).select("auc")


def _predict_mortality(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Go from events to an ensemble and its held-out AUC in one run."""
    history = _read_history(spark, args)
    params = (
        _config_from_args(StudyWindow, args),
        _config_from_args(BaggingConfig, args),
        args.eta,
        args.mu,
    )
    scores = run_mortality_prediction(
        *history, args.output, *params, args.test_fraction
    )
    return scores.select("auc").distinct()


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the risk of every living patient."""
    history = _read_history(spark, args)
    artifacts = load_vocabulary(spark, args.vocabulary), load_models(spark, args.models)
    window = StudyWindow(args.observation_days)
    return run_patient_scoring(*history, *artifacts, args.output, window)


def _backtest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replay saved models on every encounter day, and store the risks and their ROC curve."""
    artifacts = load_vocabulary(spark, args.vocabulary), load_models(spark, args.models)
    window = StudyWindow(args.observation_days, args.prediction_days)
    return run_backtest(*_read_history(spark, args), *artifacts, args.output, window)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over a folder of Parquet tables."""
    query = all_queries()[args.name]
    if args.state and "state" not in inspect.signature(query).parameters:
        raise ValueError(f"{args.name} keeps no state")
    return (
        query(spark, args.tables, args.state)
        if args.state
        else query(spark, args.tables)
    )


_COMMANDS: dict[str, tuple[Callable, tuple[str, ...]]] = {
    "ingest": (_ingest, ("events", "store")),
    "watch": (_watch, ("events", "store", "interval")),
    "statistics": (_statistics, (*_HISTORY_ARGS, "save")),
    "report": (_report, (*_HISTORY_ARGS, "save")),
    "features": (
        _features,
        (*_HISTORY_ARGS, "output", *_WINDOW_ARGS, "test_fraction", "seed"),
    ),
    "train": (_train, ("training", "models", *_SGD_ARGS, "method", "shards")),
    "train-ensemble": (
        _train_ensemble,
        ("training", "models", *_BAGGING_ARGS, *_SGD_ARGS),
    ),
    "train-from-history": (
        _train_from_history,
        (*_HISTORY_ARGS, "output", *_WINDOW_ARGS, "l2"),
    ),
    "select-penalty": (
        _select_penalty,
        ("training", "testing", "output", "mus", "n_features"),
    ),
    "compare-bagging": (
        _compare_bagging,
        (
            "training",
            "testing",
            "output",
            "members",
            "ratio",
            "l2",
            "n_features",
            "seed",
        ),
    ),
    "evaluate": (_evaluate, ("models", "testing", "output")),
    "evaluate-ensemble": (_evaluate_ensemble, ("models", "testing", "output")),
    "predict-mortality": (
        _predict_mortality,
        (
            *_HISTORY_ARGS,
            "output",
            *_WINDOW_ARGS,
            *_BAGGING_ARGS,
            "eta",
            "mu",
            "test_fraction",
        ),
    ),
    "score": (
        _score,
        (*_HISTORY_ARGS, "vocabulary", "models", "output", "observation_days"),
    ),
    "backtest": (
        _backtest,
        (
            *_HISTORY_ARGS,
            "vocabulary",
            "models",
            "output",
            "observation_days",
            "prediction_days",
        ),
    ),
    "query": (_query, ("name", "tables", "save", "state")),
}


def _config_from_args(config_cls: type, args: argparse.Namespace):
    """Build the dataclass ``config_cls`` from the arguments that match its field names."""
    return config_cls(
        **{field.name: getattr(args, field.name) for field in fields(config_cls)}
    )


def _read_history(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    events = read_events(spark, args.events, args.text_ids)
    return events, read_outcomes(spark, args.mortality, args.text_ids)


def _resolve_n_features(spark: SparkSession, args: argparse.Namespace) -> int:
    return args.n_features or infer_n_features(spark, args.training)


def _build_sgd_config(spark: SparkSession, args: argparse.Namespace) -> SgdConfig:
    return replace(
        _config_from_args(SgdConfig, args), n_features=_resolve_n_features(spark, args)
    )


def _build_parser() -> argparse.ArgumentParser:
    choices = {
        "name": sorted(all_queries()),
        "penalty": sorted(PENALTIES),
        "method": METHODS,
    }
    parser = argparse.ArgumentParser(prog="cohortflow")
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for command_name, (job, arg_names) in _COMMANDS.items():
        command = commands.add_parser(
            command_name, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job, save="")
        for name in arg_names:
            default, text = _ARGUMENT_SPECS[name]
            flag = f"--{name.replace('_', '-')}"
            if default is None:
                command.add_argument(
                    name, choices=choices.get(name), metavar=name, help=text
                )
            elif default is False:
                command.add_argument(flag, action="store_true", help=text)
            else:
                text += "" if default == "" else " (default: %(default)s)"
                command.add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    choices=choices.get(name),
                    help=text,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("cohortflow").setLevel(logging.INFO)
    try:
        result = args.job(build_session(args.master), args)
        (save_table(result, args.save) if args.save else result).show(truncate=80)
    except _USER_ERRORS as exc:
        raise SystemExit(f"cohortflow: error: {exc}") from exc
