"""End-to-end CLI tests that chain commands through their published outputs."""

import pytest

from lectern.cli import COMMANDS, build_parser, main
from lectern.plans.collection import read_collected
from lectern.sources.published import read_published
from lectern.sources.tables import read_table


@pytest.fixture
def run(spark, data, tmp_path):
    """Return a CLI runner with paths relative to ``tmp_path``; ``@name`` expands to an input table's path."""

    def run_command(line):
        args = [
            f"{data}/{arg[1:]}.parquet" if arg.startswith("@") else arg
            for arg in line.split()
        ]
        main([*args, "--base", str(tmp_path)], spark)

    return run_command


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert f"lectern {name}" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "report",
        "select-model",
        "analyse",
        "workflow",
        "ablate",
        "release",
        "train-scorer",
    ],
)
def test_stop_words_argument_is_required(name, capsys):
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args([name])
    assert "--stop-words" in capsys.readouterr().err.partition("required:")[2]


def test_pipeline_from_raw_pages_to_model_analysis(spark, run, tmp_path):
    run(
        "collect-professors --professor-pages @professor_pages --schools @schools --output professors"
    )
    run(
        "collect-reviews --review-pages @review_pages --professors professors --output reviews"
    )
    run("load-exports --review-csv reviews/v000001/reviews --output typed")
    run("load-files --files reviews/v000001/reviews --output by-header")
    assert read_published(spark, f"{tmp_path}/by-header", "quarantine").isEmpty()
    collected_count = read_collected(spark, f"{tmp_path}/reviews", "reviews").count()
    assert (
        read_published(spark, f"{tmp_path}/typed", "reviews").count()
        == collected_count
        > 0
    )

    run("stop-words --stop-words @stop_words --schools @schools --output ignored")
    review_args = "--reviews reviews --max-rows 1500"
    model_args = f"--target clarity {review_args} --stop-words ignored --min-docs 30 --seed 7 --test-share 0.3"
    grid_args = "--models ridge_regression_round --topic-counts 2 --folds 2"
    run(f"select-model {model_args} {grid_args} --test-row --output search")
    run(f"analyse {model_args} --results search --output analysis")
    test_metrics, diagnostics = (
        read_published(spark, f"{tmp_path}/analysis", name).first()
        for name in ("test_rows", "diagnosis")
    )
    assert diagnostics.test_mae == pytest.approx(test_metrics.mae)


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("clean --reviews @reviews --max-rows 200", "tag_vocabulary"),
        ("prepare --reviews @reviews --max-rows 200", "reviews"),
        ("split --reviews @reviews --max-rows 200", "clarity/test"),
        (
            "report --reviews @reviews --max-rows 200 --stop-words @stop_words",
            "sampled_top_words",
        ),
        ("change-log --reviews @reviews --review-pages @review_pages", "changes"),
        (
            "ablate --reviews @reviews --max-rows 300 --stop-words @stop_words --folds 2 --model linear_svc",
            "summary",
        ),
        ("merge-reviews --reviews @reviews --review-pages @review_pages", "reviews"),
        (
            "merge-professors --professors @professors --professor-pages @professor_pages --schools @schools",
            "professors",
        ),
    ],
)
def test_commands_publish_their_tables(spark, run, tmp_path, line, table):
    run(f"{line} --output out")
    assert not read_published(spark, f"{tmp_path}/out", table).isEmpty()


def test_trained_scorer_scores_streaming_input(spark, run, tiny_data, tmp_path, capsys):
    read_table(spark, tiny_data, "review_csv").write.parquet(f"{tmp_path}/incoming")
    model_args = (
        "--reviews @reviews --max-rows 500 --stop-words @stop_words --min-docs 20"
    )
    run(f"train-scorer --target difficulty {model_args} --output scorer")
    run("stream rating-scoring --watch incoming --scorer scorer --output scored")
    assert "predicted" in capsys.readouterr().out


def test_best_workflow_models_are_released_and_score_other_reviews(
    spark, run, tmp_path
):
    crawl_args = "--professor-pages @professor_pages --schools @schools --review-pages @review_pages"
    run(
        f"workflow {crawl_args} --stop-words @stop_words --models ordinal_logistic --topic-counts 2 --folds 2 --output all"
    )
    run(
        "release --results all --reviews all/reviews --stop-words @stop_words --output models"
    )
    run("rate --released models --reviews @reviews --max-rows 100 --output rated")
    best_models_df = (
        read_published(spark, f"{tmp_path}/rated", "ratings")
        .select("target_col", "model", "k")
        .distinct()
    )
    assert sorted(best_models_df.collect()) == [
        ("clarity", "ordinal_logistic", 2),
        ("difficulty", "ordinal_logistic", 2),
    ]


def test_query_result_can_be_saved(spark, run, data, tmp_path):
    run(f"query tag_rating_summary --data {data} --save result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 20
