"""Command-line interface: ``python -m funnelcast {predict,score,judge,load,features,versions}``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from funnelcast.models.boosting import DEFAULT_BOOSTING, BoostingSettings
from funnelcast.plans.loading import load_export
from funnelcast.plans.outcomes import judge_predictions
from funnelcast.plans.profile_table import UNSEEN
from funnelcast.plans.propensity import (
    all_features,
    predict,
    score_export,
    stored_features,
)
from funnelcast.runtime import build_session
from funnelcast.schema import DEFAULT_EVENT_SETTINGS, EventSettings
from funnelcast.sources.csv_export import Export
from funnelcast.sources.feature_store import FORMAT_OPTIONS, FeatureStore
from funnelcast.sources.tables import read_inputs
from funnelcast.sources.versions import Versions


def _run_predict(spark: SparkSession, options: argparse.Namespace) -> None:
    result = predict(
        spark,
        options.export,
        options.features,
        options.output,
        folds=options.folds,
        refresh=options.refresh,
        feature_format=options.format,
        keep=options.keep,
        mend_times=options.mend_times,
        events=EventSettings(zone=options.zone),
        boosting=BoostingSettings(round_limit=options.max_trees),
    )
    print(
        f"feature table {'built' if result.features_rebuilt else 'reused'}: {options.features}"
    )
    result.models.folds.report(spark).show()


def _run_score(spark: SparkSession, options: argparse.Namespace) -> None:
    scores_df = score_export(
        spark,
        options.models,
        options.export,
        options.output,
        options.multiline,
        options.mend_times,
    )
    unseen_count_exprs = (f"count_if({name} > 0) AS with_{name}" for name in UNSEEN)
    scores_df.selectExpr("count(*) AS users", *unseen_count_exprs).show()


def _run_evaluate(spark: SparkSession, options: argparse.Namespace) -> None:
    judge_predictions(options.output, Export(spark, options.export), options.report)
    for name in ("deciles", "auc"):
        spark.read.parquet(f"{options.report}/{name}").orderBy(1).show()


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    export = Export(spark, options.export, options.multiline)
    load_export(export, options.tables).orderBy("filename").show(truncate=False)


def _features(spark: SparkSession, options: argparse.Namespace) -> None:
    store = FeatureStore(spark, options.features, options.format, options.keep)
    inputs = read_inputs(spark, options.tables)
    event_settings = EventSettings(zone=options.zone)
    features_df, _ = stored_features(
        store,
        lambda: all_features(inputs.checked(), event_settings),
        event_settings,
        refresh=True,
    )
    print(
        f"{features_df.count()} users and {len(features_df.columns)} columns: {options.features}"
    )


def _list_versions(spark: SparkSession, options: argparse.Namespace) -> None:
    versions = Versions(spark, options.folder)
    for state, folder in [
        *versions.kept().items(),
        *(("unused", folder) for folder in versions.leftovers()),
    ]:
        print(state, folder, sep="\t")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="funnelcast", description="Purchase propensity from an app's logs."
    )
    subparsers = parser.add_subparsers(required=True, dest="command")

    feature_options = argparse.ArgumentParser(add_help=False)
    feature_options.add_argument(
        "--format",
        choices=FORMAT_OPTIONS,
        default="parquet",
        help="of the feature table",
    )
    feature_options.add_argument(
        "--zone",
        default=DEFAULT_EVENT_SETTINGS.zone,
        help="time zone of calendar days and months",
    )
    feature_options.add_argument(
        "--keep",
        type=int,
        default=2,
        help="how many versions of the table stay readable",
    )
    export_options = argparse.ArgumentParser(add_help=False)
    export_options.add_argument(
        "--multiline", action="store_true", help="let quoted text hold line breaks"
    )
    time_options = argparse.ArgumentParser(add_help=False)
    time_options.add_argument(
        "--mend-times",
        action="store_true",
        help="convert times to seconds; set aside those not in 2000-2100",
    )

    subparser = subparsers.add_parser(
        "predict",
        parents=[feature_options, time_options],
        help="from ten CSV files to probabilities",
    )
    subparser.add_argument("export", help="folder with the ten CSV files")
    subparser.add_argument(
        "features",
        help="where the feature table is kept; reused if usable, else built anew",
    )
    subparser.add_argument(
        "output",
        help="folder for predictions, models, out-of-fold scores and the fold report",
    )
    subparser.add_argument(
        "--refresh",
        action="store_true",
        help="rebuild the feature table even if it is usable",
    )
    subparser.add_argument("--folds", type=int, default=2)
    subparser.add_argument(
        "--max-trees", type=int, default=DEFAULT_BOOSTING.round_limit, help="per fold"
    )
    subparser.set_defaults(run=_run_predict)

    subparser = subparsers.add_parser(
        "score",
        parents=[export_options, time_options],
        help="score a later export with stored models",
    )
    subparser.add_argument("models", help="the folder of models that predict wrote")
    subparser.add_argument("export", help="folder with the ten CSV files")
    subparser.add_argument("output", help="folder for predictions and a quarantine")
    subparser.set_defaults(run=_run_score)

    subparser = subparsers.add_parser(
        "judge", help="from stored predictions and later outcomes to ROC AUC and lift"
    )
    subparser.add_argument("output", help="the folder that predict wrote")
    subparser.add_argument(
        "export", help="folder with the two label files of a later export"
    )
    subparser.add_argument("report", help="folder for the report and a quarantine")
    subparser.set_defaults(run=_run_evaluate)

    subparser = subparsers.add_parser(
        "load", parents=[export_options], help="from ten CSV files to Parquet tables"
    )
    subparser.add_argument("export", help="folder with the ten CSV files")
    subparser.add_argument("tables", help="folder for the typed tables")
    subparser.set_defaults(run=_run_load)

    subparser = subparsers.add_parser(
        "features", parents=[feature_options], help="from Parquet tables to features"
    )
    subparser.add_argument("tables", help="folder with the five Parquet tables")
    subparser.add_argument(
        "features", help="the feature table to publish a new version of"
    )
    subparser.set_defaults(run=_features)

    subparser = subparsers.add_parser(
        "versions", help="list the kept versions, and the folders that can be deleted"
    )
    subparser.add_argument("folder", help="a feature table or a folder of models")
    subparser.set_defaults(run=_list_versions)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a subcommand. The Spark master (local by default) and other settings come from ``spark-submit``."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("funnelcast").setLevel(logging.INFO)
    options.run(build_session(), options)
