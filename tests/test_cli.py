"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from tastekin.cli import build_parser, run_job
from tastekin.jobs import JOBS
from tests.support import assert_same_rows, stored


def run(spark, *arguments):
    return run_job(spark, build_parser().parse_args(arguments))


def test_runs_recommend_user_cosine_on_csv_inputs(spark, tmp_path, out):
    ratings = [
        "1,1,4",
        "2,1,4",
        "2,2,3",
        "2,3,0.5",
        "3,1,4",
        "3,2,2",
        "3,4,0.5",
        "bad,line",
    ]
    (tmp_path / "ratings.csv").write_text(
        "\n".join(["userId,movieId,rating", *ratings])
    )
    (tmp_path / "movies.csv").write_text(
        'id,title,genres\n2,"Two, ""Too""",Saga\n4,Four,Saga'
    )
    inputs = [f"--input={name}={tmp_path}/{name}.csv" for name in ("ratings", "movies")]
    options = ["--neighbours=1", "--threshold=0.7", "--support=1", "--length=1"]

    result_df = run(spark, "recommend_user_cosine", *inputs, *options, f"--out={out}")

    assert_same_rows(
        result_df, [(1, 2, 1, 2.0, 1, 'Two, "Too"'), (2, 4, 1, 0.5, 1, "Four")]
    )
    assert {path.name for path in Path(out).glob("[!_]*")} == {
        "recommendations",
        "input_profile",
    }
    assert stored(spark, out, "input_profile").read().count() == 7


@pytest.mark.parametrize(
    "arguments",
    [
        ["predict_all_movies", "--rules", "rated", "hot"],
    ],
)
def test_rejects_invalid_arguments_before_writing_output(
    spark, tiny_data, out, arguments
):
    with pytest.raises(ValueError):
        run(spark, *arguments, f"--data={tiny_data}", f"--out={out}")
    assert not Path(out).exists()


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
