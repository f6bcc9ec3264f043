"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lectern.functions.ratings import TARGETS
from lectern.learning.registry import MODELS
from lectern.learning.scorer import RatingScorer
from lectern.learning.topics import TopicSettings
from lectern.learning.vocabulary import DEFAULT_LIMITS, VocabularyLimits
from lectern.operators import saved_results
from lectern.operators.fold_scores import FULL_GRID, REDUCED_GRID, Grid
from lectern.operators.splits import split_totals
from lectern.operators.words import stop_word_set
from lectern.plans import collection, preparation, release, result_files
from lectern.plans.ablation import publish_ablation
from lectern.plans.model_selection import SearchConfig, select_model
from lectern.plans.report import publish_review_report
from lectern.plans.results_analysis import analyse_results
from lectern.plans.workflow import run_workflow
from lectern.queries.catalog import QUERIES
from lectern.session import build_session
from lectern.sources import files, inputs
from lectern.streaming import evaluation, ingest, ratings, scoring
from lectern.streaming.runtime import watch_folder

# Maps each stream name to its builder and the source tables whose directories it watches.
STREAMS = {
    "review-ingest": (ingest.review_ingest, ["review_pages"]),
    "review-cleaning": (ingest.review_cleaning, ["review_csv"]),
    "fetch-health": (ingest.fetch_health, ["review_pages", "professor_pages"]),
    "professor-ratings": (ratings.professor_ratings, ["reviews"]),
    "tag-ratings": (ratings.tag_ratings, ["reviews"]),
    "rating-windows": (ratings.rating_windows, ["reviews"]),
    "prediction-metrics": (evaluation.prediction_metrics, ["predictions"]),
    "leaderboard": (evaluation.leaderboard, ["fold_scores"]),
    "rating-scoring": (scoring.rating_scoring, ["review_csv"]),
}

OPTIONS = {
    "--reviews": {
        "required": True,
        "help": "reviews as Parquet or CSV, or the output of a job that collects them",
    },
    "--professors": {
        "required": True,
        "help": "professors as Parquet or CSV, or the output of their collection",
    },
    "--schools": {
        "required": True,
        "help": "the schools to collect, as Parquet or CSV",
    },
    "--professor-pages": {"required": True, "help": "captured search pages"},
    "--review-pages": {"required": True, "help": "captured review pages"},
    "--review-csv": {
        "required": True,
        "help": "a CSV file, a folder of them, or a Parquet table of records",
    },
    "--results": {
        "required": True,
        "help": "the output of select-model, a summary CSV, or a table of saved results",
    },
    "--stop-words": {
        "required": True,
        "help": "a table of word and list_name, or the output of stop-words",
    },
    "--files": {
        "required": True,
        "help": "a CSV file or a folder of them, each with its own header",
    },
    "--released": {"required": True, "help": "the output of release"},
    "--model": {
        "default": "multinomial_logreg",
        "choices": list(MODELS),
        "metavar": "MODEL",
    },
    "--output": {"required": True, "help": "the folder to publish under"},
    "--max-rows": {"type": int, "help": "read only this many reviews, for a trial run"},
    "--target": {"required": True, "choices": TARGETS},
    "--models": {
        "nargs": "+",
        "default": (),
        "choices": list(MODELS),
        "metavar": "MODEL",
        "help": "default: all",
    },
    "--topic-counts": {"nargs": "+", "type": int, "default": FULL_GRID.topic_counts},
    "--folds": {"type": int, "default": FULL_GRID.folds},
    "--svc-topic-counts": {
        "nargs": "+",
        "type": int,
        "default": REDUCED_GRID.topic_counts,
    },
    "--svc-folds": {"type": int, "default": REDUCED_GRID.folds},
    "--topics": {"type": int, "default": 5},
    "--min-docs": {
        "type": int,
        "default": DEFAULT_LIMITS.min_docs,
        "help": "documents that a term needs",
    },
    "--test-share": {
        "type": float,
        "default": 0.2,
        "help": "share of the professors on the test side",
    },
    "--seed": {"type": int, "default": 42},
    "--test-row": {
        "action": "store_true",
        "help": "also score the winner on the test side",
    },
    "--progress": {
        "help": "a folder for the scores so far; give it again to resume a stopped search"
    },
    "stream": {"choices": list(STREAMS)},
    "--watch": {
        "required": True,
        "nargs": "+",
        "help": "where Parquet files arrive; two folders for fetch-health",
    },
    "--every": {
        "help": 'keep running at this interval, such as "1 minute" (default: stop when caught up)'
    },
    "--scorer": {"help": "the output of train-scorer, for rating-scoring"},
    "query": {
        "choices": list(QUERIES),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "--data": {
        "required": True,
        "help": "a folder that holds the input tables as NAME.parquet",
    },
    "--save": {
        "help": "write the result here as Parquet instead of showing its first rows"
    },
}
_REVIEW_OPTIONS = ("--reviews", "--max-rows", "--output")
_MODELLING_OPTIONS = ("--stop-words", "--min-docs", "--seed")
_SEARCH_OPTIONS = (
    "--models",
    "--topic-counts",
    "--folds",
    "--svc-topic-counts",
    "--svc-folds",
    "--test-share",
    "--test-row",
)


@dataclass(frozen=True)
class Invocation:
    """Parsed CLI arguments, with helpers to load the inputs they reference."""

    spark: SparkSession
    args: argparse.Namespace

    def path(self, option: str) -> str | None:
        """Return an option's path, resolving a relative path against the base directory."""
        path = getattr(self.args, option)
        return path and files.resolve_path(path, self.args.base)

    def table(self, name: str) -> DataFrame:
        """Load an input table from the path given by the option of the same name."""
        return inputs.open_table(self.spark, self.path(name), name)

    def reviews(self) -> DataFrame:
        """Load the input reviews."""
        return inputs.open_reviews(self.spark, self.path("reviews"), self.args.max_rows)

    def results(self, path: str, target: str) -> DataFrame:
        """Load the results of one model search for ``target``, or a table of saved results."""
        path = inputs.resolve_table_path(self.spark, path, result_files.SUMMARY)
        if inputs.is_csv(self.spark, path):
            return result_files.read_saved_summary(self.spark, path, target)
        return saved_results.load(self.spark.read.parquet(path))

    def stop_words(self, list_name: str | None = None) -> frozenset[str]:
        """Load the stop words."""
        return stop_word_set(self.table("stop_words"), list_name)

    def topic_settings(self) -> TopicSettings:
        """Build the vocabulary and topic model settings."""
        return TopicSettings(
            VocabularyLimits(min_docs=self.args.min_docs), self.args.seed
        )

    def search(self, target: str) -> SearchConfig:
        """Build the model search configuration for ``target``."""
        args = self.args
        return SearchConfig(
            target,
            models=tuple(args.models),
            grid=Grid(args.folds, tuple(args.topic_counts)),
            reduced_grid=Grid(args.svc_folds, tuple(args.svc_topic_counts)),
            test_share=args.test_share,
            seed=args.seed,
            include_test_row=args.test_row,
            limits=self.topic_settings().limits,
        )


Job = Callable[[Invocation], DataFrame | None]
COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        COMMANDS[name] = job, options
        return job

    return register


@_register_command("collect-professors", "--professor-pages", "--schools", "--output")
def _collect_professors(run: Invocation) -> DataFrame:
    """Turn captured search pages into the professor table."""
    return collection.collect_professors(
        run.table("professor_pages"), run.table("schools"), run.path("output")
    )


@_register_command("collect-reviews", "--review-pages", "--professors", "--output")
def _collect_reviews(run: Invocation) -> DataFrame:
    """Turn captured review pages into the review table."""
    return collection.collect_reviews(
        run.table("review_pages"), run.table("professors"), run.path("output")
    )


@_register_command("load-exports", "--review-csv", "--output")
def _load_exports(run: Invocation) -> DataFrame:
    """Load exported CSV files into a typed review table."""
    return collection.load_exports(run.table("review_csv"), run.path("output"))


@_register_command("load-files", "--files", "--output")
def _load_files(run: Invocation) -> DataFrame:
    """Load CSV files whose columns may differ into a typed review table."""
    return collection.load_export_folder(
        run.spark, run.path("files"), run.path("output")
    )


@_register_command("change-log", "--review-pages", *_REVIEW_OPTIONS)
def _build_change_log(run: Invocation) -> DataFrame:
    """List the reviews that a new crawl shows to be new, edited or removed."""
    return collection.publish_change_log(
        run.reviews(), run.table("review_pages"), run.path("output")
    )


@_register_command("stop-words", "--stop-words", "--schools", "--output")
def _build_stop_words(run: Invocation) -> DataFrame:
    """Build the stop word list for modelling from English stop words and school codes and names."""
    return preparation.publish_stop_words(
        run.table("stop_words"), run.table("schools"), run.path("output")
    )


@_register_command(
    "merge-professors", "--professors", "--professor-pages", "--schools", "--output"
)
def _merge_professors(run: Invocation) -> DataFrame:
    """Merge a new crawl into the professor table."""
    input_dfs = map(run.table, ("professors", "professor_pages", "schools"))
    return collection.merge_professors(*input_dfs, run.path("output"))


@_register_command("merge-reviews", "--review-pages", *_REVIEW_OPTIONS)
def _merge_reviews(run: Invocation) -> DataFrame:
    """Merge a new crawl into the review table."""
    return collection.merge_reviews(
        run.reviews(), run.table("review_pages"), run.path("output")
    )


@_register_command("clean", *_REVIEW_OPTIONS)
def _clean(run: Invocation) -> DataFrame:
    """Clean the comments and expand the tags into 0/1 columns."""
    return preparation.publish_cleaned(run.reviews(), run.path("output")).select(
        "comment_clean", "tag_columns"
    )


@_register_command("prepare", *_REVIEW_OPTIONS)
def _prepare(run: Invocation) -> DataFrame:
    """Build the validated modelling data for both targets."""
    return preparation.publish_model_ready(run.reviews(), run.path("output"))


@_register_command("split", *_REVIEW_OPTIONS, "--test-share", "--seed")
def _split(run: Invocation) -> DataFrame:
    """Split the modelling data into train and test rows by professor."""
    split_df = preparation.publish_holdout_split(
        run.reviews(), run.path("output"), run.args.test_share, run.args.seed
    )
    return split_totals(split_df, "target_col")


@_register_command("report", *_REVIEW_OPTIONS, "--stop-words")
def _write_report(run: Invocation) -> DataFrame:
    """Write the exploratory report on the raw reviews."""
    return publish_review_report(
        run.reviews(), run.stop_words("english"), run.path("output")
    )


@_register_command(
    "select-model",
    "--target",
    *_REVIEW_OPTIONS,
    *_MODELLING_OPTIONS,
    *_SEARCH_OPTIONS,
    "--progress",
)
def _select_model(run: Invocation) -> DataFrame:
    """Grid-search models and topic counts using cross-validation grouped by professor."""
    config = run.search(run.args.target)
    results_dir = select_model(
        run.reviews(),
        run.stop_words(),
        config,
        run.path("output"),
        run.path("progress"),
    )
    return result_files.read_result_file(
        run.spark, f"{results_dir}/{result_files.SUMMARY}"
    )


@_register_command(
    "analyse",
    "--target",
    "--results",
    *_REVIEW_OPTIONS,
    *_MODELLING_OPTIONS,
    "--test-share",
)
def _analyse(run: Invocation) -> DataFrame:
    """Refit the top models from a saved search and run diagnostics on the test set."""
    target = run.args.target
    results = run.results(run.path("results"), target)
    return analyse_results(
        results,
        run.reviews(),
        run.stop_words(),
        target,
        run.path("output"),
        run.args.test_share,
        run.topic_settings(),
    )


@_register_command(
    "workflow",
    "--professor-pages",
    "--schools",
    "--review-pages",
    "--output",
    *_MODELLING_OPTIONS,
    *_SEARCH_OPTIONS,
)
def _run_workflow(run: Invocation) -> DataFrame:
    """Run the pipeline from captured pages to model results for both targets, resuming an interrupted run."""
    input_dfs = map(run.table, ("professor_pages", "schools", "review_pages"))
    return run_workflow(
        *input_dfs,
        run.stop_words(),
        run.path("output"),
        [run.search(target) for target in TARGETS],
    )


@_register_command(
    "ablate", *_REVIEW_OPTIONS, *_MODELLING_OPTIONS, "--model", "--topics", "--folds"
)
def _ablate(run: Invocation) -> DataFrame:
    """Run an ablation study of the topic and tag features."""
    ablation_args = (
        run.args.model,
        run.args.topics,
        run.args.folds,
        run.topic_settings(),
    )
    return publish_ablation(
        run.reviews(), run.stop_words(), run.path("output"), *ablation_args
    )


@_register_command("release", "--results", *_REVIEW_OPTIONS, *_MODELLING_OPTIONS)
def _release(run: Invocation) -> None:
    """Refit and save each target's best model; --results is a table of saved results or the output of workflow."""
    path = run.path("results")
    if all(files.exists(run.spark, f"{path}/{target}") for target in TARGETS):
        results = reduce(
            DataFrame.unionByName,
            (run.results(f"{path}/{target}", target) for target in TARGETS),
        )
    else:
        results = saved_results.load(run.spark.read.parquet(path))
    release.release_models(
        results,
        run.reviews(),
        run.stop_words(),
        run.path("output"),
        run.topic_settings(),
    )


@_register_command("rate", "--released", *_REVIEW_OPTIONS)
def _predict_ratings(run: Invocation) -> DataFrame:
    """Predict ratings for every usable comment with the released models."""
    return release.rate_reviews(run.reviews(), run.path("released"), run.path("output"))


@_register_command(
    "train-scorer", "--target", *_REVIEW_OPTIONS, *_MODELLING_OPTIONS, "--topics"
)
def _train_scorer(run: Invocation) -> None:
    """Train and save an ordinal model for the rating-scoring stream."""
    scorer = RatingScorer.train(
        run.reviews(),
        run.stop_words(),
        run.args.target,
        run.args.topics,
        settings=run.topic_settings(),
    )
    scorer.publish(run.spark, run.path("output"))


@_register_command("stream", "stream", "--watch", "--output", "--every", "--scorer")
def _run_stream(run: Invocation) -> DataFrame:
    """Incrementally update a table as files arrive, resuming from the checkpoint in the output directory."""
    build_stream, tables = STREAMS[run.args.stream]
    if len(run.args.watch) != len(tables):
        raise SystemExit(
            f"{run.args.stream} needs --watch with a folder for: {', '.join(tables)}"
        )
    source_dirs = (files.resolve_path(path, run.args.base) for path in run.args.watch)
    sources = [
        watch_folder(run.spark, source_dir, table)
        for source_dir, table in zip(source_dirs, tables)
    ]
    if build_stream is scoring.rating_scoring:
        if not run.args.scorer:
            raise SystemExit("rating-scoring needs --scorer")
        sources.append(RatingScorer.load(run.spark, run.path("scorer")))
    job = build_stream(*sources, run.path("output"))
    job.start(run.args.every).awaitTermination()
    return job.result()


@_register_command("query", "query", "--data", "--save")
def _run_query(run: Invocation) -> DataFrame | None:
    """Run one of the standard queries on a data directory."""
    result = QUERIES[run.args.query](run.spark, run.path("data"))
    return result.write.parquet(run.path("save")) if run.args.save else result


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(
        prog="lectern", description="Review analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.add_argument(
            "--base", help="the folder that relative paths start from"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lectern").setLevel(logging.INFO)
    result = args.job(Invocation(spark or build_session(), args))
    if result is not None:
        result.show(40, truncate=40)
