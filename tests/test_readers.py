"""Tests for reading input tables in each supported format."""

import json

import pytest

from tastekin.sources.readers import read_table
from tastekin.sources.store import StoredTable
from tastekin.sources.workspace import Workspace
from tests.support import assert_same_rows, make_df, settings


def test_csv_maps_columns_by_position_and_unescapes_doubled_quotes(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text(
        "userId,movieId,rating\n5000000001,2,3.5\nx,2,4\n"
    )
    (tmp_path / "movies.csv").write_text(
        'id,title,genres\n2,"Dots, ""Dashes"" \\",Saga\n'
    )

    ratings = read_table(spark, str(tmp_path / "ratings.csv"), "ratings")
    assert_same_rows(ratings, [(5000000001, 2, 3.5, None), (None, 2, 4.0, None)])
    movies = read_table(spark, str(tmp_path / "movies.csv"), "movies")
    assert_same_rows(movies, [(2, 'Dots, "Dashes" \\', "Saga")])


def test_reads_selected_fields_from_nested_json_lines(spark, tmp_path):
    document = {
        "doc_no": 1,
        "id": "u",
        "collect_movie": [{"id": "f", "score": 4}],
        "extra": 1,
    }
    (tmp_path / "part-0.jsonl").write_text(json.dumps(document))

    users = Workspace(spark, {"user_docs": str(tmp_path)}).read(
        "user_docs", "id", "collect_movie"
    )
    assert_same_rows(users, [("u", [("f", 4)])])


def test_reads_url_lists_from_text_file_and_stored_table(spark, tmp_path):
    (tmp_path / "todo.txt").write_bytes(b"a\r\n\nb\rc\n")
    lines = read_table(spark, str(tmp_path / "todo.txt"), "user_urls")
    StoredTable(spark, str(tmp_path / "stored"), file_format="text").replace(lines)

    assert_same_rows(lines, [("a\r",), ("",), ("b\rc",)])
    assert_same_rows(read_table(spark, str(tmp_path / "stored"), "user_urls"), lines)


def test_catalog_read_casts_types_and_applies_column_mapping(spark):
    source = make_df(
        spark, [("Saga", 7, "Dots")], "genres string, film int, title string"
    )
    source.createOrReplaceTempView("films_in_catalog")

    movies = read_table(spark, "table:films_in_catalog", "movies", {"movie_id": "film"})
    assert movies.dtypes[0] == ("movie_id", "bigint")
    assert_same_rows(movies, [(7, "Dots", "Saga")])


def test_lines_are_numbered_per_file_across_partitions(spark, tmp_path):
    files = {
        name: [f"{name} {n}" * (n % 3) for n in range(400)]
        for name in ("a.csv", "b.csv")
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        numbered_lines = read_table(spark, str(tmp_path), "csv_lines")
    expected = [
        (name, n, line) for name in files for n, line in enumerate(files[name], 1)
    ]
    assert_same_rows(numbered_lines, expected)


def test_missing_input_error_includes_table_name(spark):
    with pytest.raises(ValueError, match="'movies'"):
        Workspace(spark, {"ratings": "somewhere"}).read("movies")
