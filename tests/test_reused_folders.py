"""Tests that a reused output directory has the same rows as a fresh run, readable as plain files."""

import pytest

from tastekin.plans import recommendations
from tastekin.sources.published import PublishedTable
from tastekin.sources.store import StoredTable
from tests.support import assert_same_rows, read_published, stored, write_inputs

# One device clicks two products in January, and another clicks two in March.
ACTION_LOG = [("d1", p, "click", 20230102) for p in "ab"] + [
    ("d2", p, "click", 20230302) for p in "ac"
]


def test_failed_write_leaves_previous_output_readable(spark, out):
    table = PublishedTable(spark, out, "numbers")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(100).selectExpr("IF(id < 99, id, raise_error('stopped')) AS id")
        )
    assert_same_rows(read_published(out, "numbers"), [(0,), (1,), (2,)])

    table.replace(table.read().filter("id > 0"))
    assert_same_rows(spark.read.parquet(f"{out}/numbers"), [(1,), (2,)])


def test_refresh_reports_changes_on_retry_and_applies_corrected_file(
    spark, tmp_path, out, monkeypatch
):
    def refresh(line):
        data = write_inputs(
            tmp_path / "data",
            ratings=[(1, 1, 5.0), (2, 1, 5.0), (2, 2, 1.0), (2, 3, 1.0), (3, 1, 5.0)],
            movies=[(2, "Two"), (3, "Three")],
            csv_lines=[
                ("ratings_1.csv", 1, "userId,movieId,rating"),
                ("ratings_1.csv", 2, line),
            ],
        )
        return recommendations.refresh_recommendations(spark, data, out)

    def fail_before_final_write(self, *args):
        if self.path.endswith("applied_lines"):
            raise InterruptedError
        return original_save(self, *args)

    original_save = StoredTable._save
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_save", fail_before_final_write)
        refresh("3,2,1")

    assert_same_rows(refresh("3,2,1"), [(1, "added", [], [2])])
    assert_same_rows(refresh("3,3,1"), [(1, "changed", [2], [3])])
    assert_same_rows(read_published(out, "list_changes"), [(1, "changed", [2], [3])])
    assert_same_rows(stored(spark, out, "current_lists").read(), [(1, [3])])
