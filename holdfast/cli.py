"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.dates import utc_now
from holdfast.models.churn import BoostedTrees
from holdfast.plans import (
    dashboard,
    exploration,
    feed_loads,
    full_run,
    history,
    ingestion,
    modelling,
    promotion,
    utilities,
    warehouse,
)
from holdfast.queries import get_named_queries
from holdfast.schemas import MissingInputError
from holdfast.session import build_session
from holdfast.sources.fixed_files import FixedFiles
from holdfast.sources.store import Store
from holdfast.sources.tables import read_table
from holdfast.streaming import (
    activity_features,
    churn_trend,
    daily_engagement,
    file_scoring,
    inactivity_spells,
    segment_learning,
    support_alerts,
    tier_changes,
)
from holdfast.streaming.runner import Pace


def run_query(
    spark: SparkSession,
    name: str,
    source: str,
    target: str,
    as_of: date | None = None,
    log_start: date | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Run one of the named ``queries``, such as ``scores.auc_roc``, and publish its result."""
    query = get_named_queries()[name]
    store = Store(spark, target)
    parameters = inspect.signature(query).parameters
    date_args = {
        key: value
        for key, value in (("as_of", as_of), ("log_start", log_start))
        if value
    }
    if unsupported := sorted(date_args.keys() - parameters.keys()):
        raise SystemExit(
            f"holdfast: {name} takes no --{unsupported[0].replace('_', '-')}"
        )
    if "as_of" in parameters:
        date_args.setdefault("as_of", utc_now().date())
    if "log_start" in parameters and not log_start:
        min_date_df = read_table(spark, source, "login_sessions").selectExpr(
            "date(min(created_at))"
        )
        date_args["log_start"] = min_date_df.first()[0] or date_args["as_of"]
    store.publish({query.__name__: query(spark, source, **date_args)}, file_format)
    return store.read(query.__name__)


def list_queries() -> None:
    """Print the name and description of each query that ``report`` can run."""
    for name, query in get_named_queries().items():
        print(f"{name}\n    {inspect.getdoc(query)}")


COMMANDS: dict[str, Callable] = {
    "run": full_run.run_everything,
    "ingest": ingestion.ingest_customer_files,
    "prepare": ingestion.prepare_customer_files,
    "explore": exploration.explore,
    "train": modelling.train_and_compare,
    "lift": modelling.measure_lift,
    "score": modelling.score_customers,
    "explain": modelling.explain_campaign,
    "drift": modelling.check_drift,
    "segment": modelling.segment_customers,
    "segment-new": modelling.segment_new_customers,
    "promote": promotion.promote_if_better,
    "export": dashboard.export_dashboards,
    "publish": dashboard.publish_dashboards,
    "campaign": dashboard.export_campaign,
    "queries": list_queries,
    "report": run_query,
    "sql": warehouse.run_sql,
    "warehouse-reports": warehouse.run_reports,
    "warehouse-legacy": warehouse.rebuild_legacy_view,
    "warehouse-campaign": warehouse.export_active_campaign,
    "warehouse-score": warehouse.train_and_score,
    "warehouse-forecast": warehouse.forecast_churn,
    "load-predictions": feed_loads.load_predictions,
    "load-segments": feed_loads.load_segments,
    "backfill": history.backfill_features,
    "merge-activity": history.merge_daily_activity,
    "repair-activity": history.repair_daily_activity,
    "stream-features": activity_features.keep_activity_features,
    "stream-engagement": daily_engagement.keep_daily_engagement,
    "stream-alerts": support_alerts.keep_support_alerts,
    "stream-inactivity": inactivity_spells.keep_inactivity_spells,
    "stream-trend": churn_trend.keep_churn_trend,
    "stream-tiers": tier_changes.keep_tier_changes,
    "stream-scores": file_scoring.score_arriving_files,
    "stream-segments": segment_learning.learn_segments,
    "show": utilities.read_dataset,
    "folders": utilities.open_store,
    "register": utilities.register_tables,
}

# argparse settings for job parameters other than plain paths and names. Any remaining parameters
# are only available through the Python API.
_OPTIONS = {
    "as_of": {
        "type": date.fromisoformat,
        "help": "the report date; today (UTC) by default",
    },
    "budget": {"type": float, "help": "the share of customers to contact"},
    "dates": {"type": date.fromisoformat, "nargs": "+", "required": True},
    "decay": {"type": float, "help": "the weight that earlier batches keep"},
    "file_format": {"choices": ["parquet", "csv", "json"]},
    "horizon_days": {"type": int, "help": "how far ahead a cancellation counts"},
    "input_format": {"choices": file_scoring.INPUT_FORMATS},
    "load_time": {
        "type": datetime.fromisoformat,
        "help": "stands in for a missing scored_at",
    },
    "loads": {
        "type": datetime.fromisoformat,
        "nargs": "+",
        "help": "where each load ends",
    },
    "log_start": {
        "type": date.fromisoformat,
        "help": "by default the day of the first session",
    },
    "n_segments": {"type": int},
    "name": {
        "required": True,
        "choices": list(get_named_queries()),
        "metavar": "AREA.QUERY",
    },
    "rebuild": {
        "action": "store_true",
        "help": "also redo the dates that are finished",
    },
    "stages": {"nargs": "+", "choices": full_run.STAGES},
    "value_per_customer": {
        "type": float,
        "help": "the dollars that one kept customer is worth",
    },
}
# Parameters that take a config object, mapped to the config class and one option per field.
_BUNDLES = {
    "pace": (
        Pace,
        {
            "files_per_batch": {"type": int},
            "bytes_per_batch": {"type": int},
            "interval": {
                "help": "keep watching, with a batch every so often, such as '5 minutes'"
            },
        },
    ),
    "trees": (
        BoostedTrees,
        {
            "n_trees": {"type": int},
            "depth": {"type": int},
            "learning_rate": {"type": float},
        },
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print a preview of its result or its published output paths."""
    options = vars(_build_parser().parse_args(argv))
    job = COMMANDS[options.pop("command")]
    parameters = inspect.signature(job).parameters
    if "as_of" in parameters and parameters["as_of"].default is inspect.Parameter.empty:
        options.setdefault("as_of", utc_now().date())
    for name in _BUNDLES.keys() & parameters.keys():
        config_cls, fields = _BUNDLES[name]
        options[name] = config_cls(
            **{key: options.pop(key) for key in fields if key in options}
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    if "spark" in parameters:
        options["spark"] = build_session()
    try:
        _print_result(job(**options))
    except MissingInputError as error:
        raise SystemExit(f"holdfast: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Customer-retention jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        for option, settings in _get_job_options(job).items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **settings)
    return parser


def _get_job_options(job: Callable) -> dict[str, dict]:
    options = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if name in _BUNDLES:
            options |= _BUNDLES[name][1]
        elif name in _OPTIONS:
            options[name] = _OPTIONS[name]
        elif parameter.annotation is str:
            options[name] = {"required": True}
    return options


def _print_result(result: DataFrame | Store | FixedFiles | None) -> None:
    if isinstance(result, DataFrame):
        result.show(truncate=40)
    elif isinstance(result, Store):
        for name in sorted(result.current().datasets):
            for folder in result.folders(name):
                print(name, folder, sep="\t")
    elif isinstance(result, FixedFiles):
        print(*map(result.path_of, result.names()), sep="\n")
