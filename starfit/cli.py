"""Command-line interface. Run with `python -m starfit <command> ...` or through spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starfit.functions.ratings import SECONDS_PER_DAY
from starfit.operators.folds import DEFAULT_FOLDS
from starfit.operators.parsing import parse_catalog
from starfit.operators.revisions import REVISION_SPAN, filter_valid_ratings
from starfit.operators.splitting import VALIDATION_SEED
from starfit.operators.timelines import DEFAULT_SESSION_GAP
from starfit.plans import (
    evaluation,
    exports,
    ingest,
    models,
    report,
    snapshots,
    study,
    updates,
)
from starfit.plans.study import StudySettings
from starfit.queries import loading, overviews, penalties, residuals, tastes, timelines
from starfit.queries import models as model_queries
from starfit.session import build_session, with_partitions
from starfit.sources import schemas
from starfit.sources.keyed import KeyedTable
from starfit.sources.outputs import VersionedOutput, Version
from starfit.sources.streams import stream_feed, stream_lines
from starfit.sources.tables import Inputs, read_validated_parquet
from starfit.sources.text import read_numbered_lines
from starfit.streaming import models as model_streams
from starfit.streaming import ratings as rating_streams
from starfit.streaming.revisions import keep_revisions
from starfit.streaming.sessions import keep_sessions
from starfit.streaming.sinks import Destination
from starfit.streaming.trends import (
    ALLOWED_LATENESS_DAYS,
    WINDOW_DAYS,
    keep_item_trends,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        loading,
        model_queries,
        penalties,
        residuals,
        tastes,
        timelines,
        overviews,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}

_MODEL_STREAMS = {
    "predictions": model_streams.score_arrivals,
    "daily_error": model_streams.keep_daily_error,
    "item_effects": model_streams.keep_item_effects,
    "new_user_effects": model_streams.keep_new_user_effects,
}

# Option definitions shared by all commands, keyed by the command function's parameter name.
_OPTIONS = {
    "input": dict(help="folder of input tables, or the output of `ingest` or `split`"),
    "tables": dict(help="folder of input tables"),
    "output": dict(help="folder to publish to; earlier results in it are kept"),
    "lines": dict(help="text files of user_id::item_id::rating::ts"),
    "catalog": dict(help="text files of item_id::title::genres"),
    "ratings": dict(help="Parquet table of six-column ratings"),
    "feed": dict(help="Parquet files of newly arrived ratings"),
    "model": dict(help="folder of a stored model, such as <output of `train`>/model"),
    "top_n": dict(help="recommendations per user", type=int),
    "every": dict(
        help="keep running and look for new files this often, such as '1 minute'"
    ),
    "keep": dict(help="the table to keep current", choices=list(_MODEL_STREAMS)),
    "name": dict(
        help="one of the queries listed below", choices=list(QUERIES), metavar="NAME"
    ),
    "table": dict(help="table whose first rows to print"),
    "validation_seed": dict(help="seed of the draw of validation ratings", type=int),
    "ingested": dict(
        help="folder for the snapshots, such as the output of an earlier `ingest`"
    ),
    "folds": dict(help="number of folds", type=int),
    "window_days": dict(help="days that a window covers", type=int),
    "span": dict(help="most seconds between a rating and its revision", type=int),
    "gap": dict(help="longest pause, in seconds, within one sitting", type=int),
    "lateness_days": dict(
        help="days that state waits for late ratings; later ones still count", type=int
    ),
}

# Options added to every command that has a `settings` parameter. Each overrides one field of the settings
# saved in the output directory, and the override is persisted there.
_STUDY_OPTIONS = {
    "lam": ("lam", float, "penalty to use instead of tuning one"),
    "split_seed": ("split_seed", int, "seed of the draw of test ratings"),
    "validation_seed": (
        "validation_seed",
        int,
        "seed of the draw of validation ratings, for `study`",
    ),
    "item_groups": ("item_grouping.k", int, "number of item groups"),
    "user_groups": ("user_grouping.k", int, "number of user groups"),
    "item_seed": ("item_grouping.seed", int, "seed of the item clustering"),
    "user_seed": ("user_grouping.seed", int, "seed of the user clustering"),
    "top_users": (
        "item_grouping.core.top_n",
        int,
        "how many of the busiest users items are compared by",
    ),
    "top_items": (
        "user_grouping.core.top_n",
        int,
        "how many of the most rated items users are compared by",
    ),
    "min_item_rows": (
        "item_grouping.core.min_rows",
        int,
        "ratings by those users that an item needs to be grouped",
    ),
    "min_user_rows": (
        "user_grouping.core.min_rows",
        int,
        "ratings of those items that a user needs to be grouped",
    ),
}


def _run_ingest(
    spark: SparkSession,
    lines: str,
    catalog: str,
    output: str,
    validation_seed: int = VALIDATION_SEED,
) -> None:
    """Load the raw exports and split them into development and validation snapshots."""
    _print_version_summary(
        ingest.prepare_exports(spark, lines, catalog, output, validation_seed)
    )


def _run_study(
    spark: SparkSession,
    lines: str,
    catalog: str,
    output: str,
    settings: StudySettings,
    ingested: str | None = None,
) -> None:
    """Build the final model, its validation error and the report from the raw exports. Resumes if interrupted."""
    _print_version_summary(
        exports.run_study_from_exports(
            spark, lines, catalog, output, settings, ingested
        ).predictions()
    )


def _run_split(spark: SparkSession, ratings: str, output: str) -> None:
    """Split a ratings table into train, test and validation snapshots."""
    _print_version_summary(
        snapshots.split_and_store(
            read_validated_parquet(spark, ratings, schemas.RATINGS), output
        )
    )


def _run_analyse(
    spark: SparkSession, input: str, output: str, settings: StudySettings
) -> None:
    """Run the full study and compare all models on the validation set. Resumes if interrupted."""
    study.run_full_analysis(spark, input, output, settings).table("results").orderBy(
        "step"
    ).show()


def _run_train(
    spark: SparkSession, input: str, output: str, settings: StudySettings
) -> None:
    """Cluster users and items, tune and save the final model, and score the validation set. Resumes if interrupted."""
    _print_version_summary(study.train_final_model(spark, input, output, settings))


def _run_report(
    spark: SparkSession, input: str, output: str, settings: StudySettings
) -> None:
    """Write all tables used in the study report. Resumes if interrupted."""
    report.publish_report_tables(spark, input, output, settings).show(truncate=False)


def _run_cross_validate(
    spark: SparkSession, tables: str, output: str, folds: int = DEFAULT_FOLDS
) -> None:
    """Tune and compare the models with k-fold cross-validation on the development set, using the predefined groups."""
    inputs = Inputs(spark, tables)
    version = evaluation.publish_cross_validation(
        inputs.dev, model_queries.load_predefined_groups(inputs), output, folds
    )
    version.table("results").select("step", "lam", "cv_rmse").distinct().orderBy(
        "cv_rmse"
    ).show()


def _run_stack(
    spark: SparkSession, tables: str, output: str, folds: int = DEFAULT_FOLDS
) -> None:
    """Save a stacked model with effect weights fitted on folds of the development set, and report the improvement."""
    inputs = Inputs(spark, tables)
    groups = model_queries.load_predefined_groups(inputs)
    models.publish_stacked_model(
        inputs.dev, inputs.validation, groups, output, folds
    ).table("gains").show()


def _run_score(spark: SparkSession, model: str, ratings: str, output: str) -> None:
    """Score a ratings table with a saved model and report the error."""
    _print_version_summary(
        models.score_with_stored_model(
            model, read_validated_parquet(spark, ratings, schemas.RATINGS), output
        )
    )


def _run_evaluate(spark: SparkSession, model: str, ratings: str) -> None:
    """Report a saved model's error and coverage on the valid rows of any ratings table, without writing output."""
    metrics_df = models.evaluate_stored(
        model,
        filter_valid_ratings(
            read_validated_parquet(spark, ratings, schemas.RATINGS[:3])
        ),
    )
    metrics_df.selectExpr("*", "n_rows - n_scored AS n_unscored").show()


def _run_recommend(
    spark: SparkSession, model: str, input: str, output: str, top_n: int = 10
) -> None:
    """Recommend the top N items for each user, excluding items they rated in the development set."""
    rated_df = snapshots.open_snapshots(spark, input).dev
    _print_version_summary(
        models.publish_recommendations(
            models.load_model(spark, model), rated_df, output, top_n
        )
    )


def _run_merge(spark: SparkSession, input: str, feed: str, output: str) -> None:
    """Upsert a feed into the current ratings table, initialising it from the development set if needed."""
    if not updates.get_current_ratings_table(spark, output).exists():
        updates.store_current_ratings(
            snapshots.open_snapshots(spark, input).dev, output
        )
    _print_version_summary(
        updates.merge_feed(read_validated_parquet(spark, feed, schemas.FEED), output)
    )


def _run_refresh(spark: SparkSession, input: str, feed: str, output: str) -> None:
    """Update a saved item and user model from a feed, initialising it from the development set if needed."""
    if VersionedOutput(spark, output).latest() is None:
        updates.store_refreshable_model(
            snapshots.open_snapshots(spark, input).dev, output
        )
    _print_version_summary(
        updates.refresh_model(read_validated_parquet(spark, feed, schemas.FEED), output)
    )


def _run_stream_ingest(
    spark: SparkSession, lines: str, catalog: str, output: str, every: str | None = None
) -> None:
    """Append rating files to the ratings table as they arrive."""
    catalog_df = parse_catalog(read_numbered_lines(spark, catalog))
    rating_streams.ingest_lines(
        stream_lines(spark, lines), catalog_df, Destination(output, every)
    ).finish()


def _run_stream_latest(
    spark: SparkSession, feed: str, output: str, every: str | None = None
) -> None:
    """Maintain the latest rating for each user-item pair."""
    rating_streams.keep_latest_ratings(
        stream_feed(spark, feed), Destination(output, every)
    ).finish()


def _run_stream_first_times(
    spark: SparkSession, input: str, feed: str, output: str, every: str | None = None
) -> None:
    """Maintain the first rating timestamp for each item and user."""
    history_df = snapshots.open_snapshots(spark, input).dev
    rating_streams.keep_first_rating_times(
        stream_feed(spark, feed), history_df, Destination(output, every)
    ).finish()


def _run_stream_trends(
    spark: SparkSession,
    feed: str,
    output: str,
    window_days: int = WINDOW_DAYS,
    lateness_days: int = ALLOWED_LATENESS_DAYS,
    every: str | None = None,
) -> None:
    """Maintain each item's rating count and mean over sliding windows."""
    keep_item_trends(
        stream_feed(spark, feed), Destination(output, every), window_days, lateness_days
    ).finish()


def _run_stream_revisions(
    spark: SparkSession,
    feed: str,
    output: str,
    span: int = REVISION_SPAN,
    lateness_days: int = ALLOWED_LATENESS_DAYS,
    every: str | None = None,
) -> None:
    """Match each rating with its revisions."""
    keep_revisions(
        stream_feed(spark, feed),
        Destination(output, every),
        span,
        lateness_days * SECONDS_PER_DAY,
    ).finish()


def _run_stream_sessions(
    spark: SparkSession,
    feed: str,
    output: str,
    gap: int = DEFAULT_SESSION_GAP,
    every: str | None = None,
) -> None:
    """Maintain each user's rating sessions."""
    keep_sessions(stream_feed(spark, feed), Destination(output, every), gap).finish()


def _run_stream_model(
    spark: SparkSession,
    keep: str,
    model: str,
    feed: str,
    output: str,
    every: str | None = None,
) -> None:
    """Apply a saved model to a streaming feed."""
    _MODEL_STREAMS[keep](
        stream_feed(spark, feed),
        models.load_model(spark, model),
        Destination(output, every),
    ).finish()


def _run_query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run a built-in query on a directory of input tables, and print the first rows or publish the full result."""
    result_df = QUERIES[name](spark, tables)
    if output is None:
        result_df.show()
    else:
        _print_version_summary(
            VersionedOutput(spark, output).publish({name: result_df})
        )


def _run_show(spark: SparkSession, output: str, table: str | None = None) -> None:
    """List the published contents of an output directory, or print the first rows of one table."""
    version = VersionedOutput(spark, output).current()
    if table is not None:
        version.table(table).show()
        return
    _print_version_summary(version)
    for path in version.output.superseded():
        print(f"no longer used: {path}")
    if "keys" in version.facts:
        KeyedTable(spark, output, version.facts["keys"]).read().show()


_COMMANDS = {
    "ingest": _run_ingest,
    "split": _run_split,
    "study": _run_study,
    "analyse": _run_analyse,
    "train": _run_train,
    "report": _run_report,
    "cross-validate": _run_cross_validate,
    "stack": _run_stack,
    "score": _run_score,
    "evaluate": _run_evaluate,
    "recommend": _run_recommend,
    "merge": _run_merge,
    "refresh": _run_refresh,
    "stream-ingest": _run_stream_ingest,
    "stream-latest": _run_stream_latest,
    "stream-first-times": _run_stream_first_times,
    "stream-trends": _run_stream_trends,
    "stream-revisions": _run_stream_revisions,
    "stream-sessions": _run_stream_sessions,
    "stream-model": _run_stream_model,
    "query": _run_query,
    "show": _run_show,
}


def _print_version_summary(version: Version) -> None:
    for name in sorted(version.entries):
        print(
            f"{name}: {version.n_rows(name)} rows in {', '.join(version.paths(name))}"
        )
    for name, value in version.facts.items():
        print(f"{name} = {value}")


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _replace_nested_field(settings: Any, field_path: str, value: Any) -> Any:
    """Return a copy of `settings` with the field at the dotted `field_path` set to `value`."""
    name, _, subpath = field_path.partition(".")
    return replace(
        settings,
        **{
            name: (
                _replace_nested_field(getattr(settings, name), subpath, value)
                if subpath
                else value
            )
        },
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "starfit", description="Rating prediction on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, command in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            if parameter.name == "settings":
                for option, (_, arg_type, help_text) in _STUDY_OPTIONS.items():
                    subparser.add_argument(
                        _to_cli_flag(option), type=arg_type, help=help_text
                    )
                continue
            arg_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                _to_cli_flag(parameter.name), **arg_kwargs, **_OPTIONS[parameter.name]
            )
        help_text = "shuffle partitions; a stream's state keeps the number that it first started with"
        subparser.add_argument("--partitions", type=int, help=help_text)
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starfit").setLevel(logging.INFO)
    command = _COMMANDS[options.pop("command")]
    spark = with_partitions(build_session(), options.pop("partitions"))
    if "settings" in inspect.signature(command).parameters:
        options["settings"] = StudySettings.stored_in(spark, options["output"])
        for option, (field_path, _, _) in _STUDY_OPTIONS.items():
            if (value := options.pop(option)) is not None:
                options["settings"] = _replace_nested_field(
                    options["settings"], field_path, value
                )
    command(spark, **options)
