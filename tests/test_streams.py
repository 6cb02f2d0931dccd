"""Tests for streaming failure recovery, out-of-order input and updates to earlier output."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tastekin.jobs import JOBS
from tastekin.plans import extraction
from tastekin.sources.schemas import SCHEMAS
from tastekin.sources.scratch import scratch_path, stage
from tastekin.sources.store import StoredTable
from tastekin.streaming import crawl, movies, products
from tests.film_site import film_page, film_url, list_page, listing
from tests.support import (
    arrow_table,
    assert_same_rows,
    executed_plan,
    make_df,
    run_sql,
    settings,
    get_job_sql,
    stored,
)


class LandingZone(dict):
    """Mapping of input table names to landing directories. Each delivery adds one Parquet file."""

    def __init__(self, root):
        super().__init__({name: str(root / name) for name in SCHEMAS})
        self.deliveries = 0
        for name in SCHEMAS:
            (root / name).mkdir()

    def deliver(self, name, *rows):
        self.deliveries += 1
        pq.write_table(
            arrow_table(rows, SCHEMAS[name]), f"{self[name]}/{self.deliveries}.parquet"
        )


@pytest.fixture
def landing(tmp_path):
    return LandingZone(tmp_path)


# For each stream, a table written before the micro-batch commits, used to inject a failure.
EARLY_WRITES = {
    "stream_movie_rating_stats": "movie_stats",
    "stream_user_neighbours": "mean_ratings",
    "stream_rating_predictions": "predictions",
    "stream_implicit_scores": "live_scores",
    "stream_daily_top_products": "daily_totals",
    "stream_product_cooccurrence": "pair_counts",
    "stream_movie_documents": "listed_films",
    "stream_list_progress": "fetched_list_pages",
}


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_batch_is_applied_exactly_once_after_partial_failure(
    spark, tiny_data, tmp_path, monkeypatch, concurrently, name
):
    def save_then_fail(self, df, kind, version):
        result = original_save(self, df, kind, version)
        if self.path in paths_to_fail and version == 1:
            paths_to_fail.remove(self.path)
            raise InterruptedError
        return result

    def fail_and_resume(name):
        out = str(tmp_path / name)
        paths_to_fail.add(f"{out}/{EARLY_WRITES[name]}")
        with pytest.raises(StreamingQueryException):
            JOBS[name](spark, tiny_data, out)
        actual = JOBS[name](spark, tiny_data, out).collect()
        sql = get_job_sql(name)
        expected = (
            run_sql(tiny_data, sql)[1]
            if sql
            else JOBS[name](spark, tiny_data).collect()
        )
        return actual, expected

    original_save = StoredTable._save
    paths_to_fail = set()
    monkeypatch.setattr(StoredTable, "_save", save_then_fail)
    actual, expected = concurrently(fail_and_resume)
    assert expected
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("kind", ["stored", "catalog"])
def test_streams_appended_rows_and_rejects_overwritten_source(
    spark, tmp_path, out, kind
):
    click = ("d", "p", "click", 20230101)
    like = ("d", "p", "like", None)
    log_table = StoredTable(spark, str(tmp_path / "log"))
    data = {"action_log": log_table.path if kind == "stored" else "table:growing_log"}

    def write_and_stream(mode, *rows):
        rows = make_df(spark, rows, SCHEMAS["action_log"])
        if kind == "catalog":
            rows.write.saveAsTable("growing_log", mode=mode)
        else:
            (log_table.append if mode == "append" else log_table.replace)(rows)
        return products.stream_implicit_scores(spark, data, out, batches=1)

    assert_same_rows(write_and_stream("append", click), [("d", "p", 1, 1, 20230101)])
    assert_same_rows(
        write_and_stream("append", click, like), [("d", "p", 3, 6, 20230101)]
    )
    with pytest.raises(ValueError, match="have changed"):
        write_and_stream("overwrite", like)
    assert (
        "RocksDBStateStoreProvider"
        in Path(out, "checkpoints/live_scores/offsets/0").read_text()
    )


def test_single_row_batch_reads_only_related_ratings(spark, landing, out, monkeypatch):
    def spy_stage(df):
        staged_df = stage(df)
        stage_calls.append((staged_df.count(), executed_plan(df)))
        return staged_df

    landing.deliver("ratings", *[(user, user // 2, 3.0) for user in range(1000)])
    movies.stream_user_neighbours(spark, landing, out)
    landing.deliver("ratings", (1000, 7, 1.0))
    stage_calls = []
    scratch_dir = Path(scratch_path(spark).removeprefix("file:")).parent
    monkeypatch.setattr(movies, "stage", spy_stage)
    paths_before = set(scratch_dir.iterdir())
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        neighbours = movies.stream_user_neighbours(spark, landing, out)

    assert neighbours.count() == 1004
    assert_same_rows(
        neighbours.filter("user_id = 14"), [(14, 15, 1, 1.0), (14, 1000, 2, 1.0)]
    )
    assert [row_count for row_count, _ in stage_calls] == [1, 3, 3]
    assert "In(user_id, [1000,14,15])" in stage_calls[-1][1]
    assert set(scratch_dir.iterdir()) == paths_before


def test_late_rows_update_daily_ranking_and_invalid_dates_are_quarantined(
    spark, landing, out
):
    landing.deliver(
        "action_log", ("d1", "a", "like", 20230101), ("d1", "b", "click", 20230102)
    )
    products.stream_daily_top_products(spark, landing, out, length=1)
    late_rows = [("d1", "c", "apply", 20230101)] * 2 + [("d1", "b", None, 20230102)]
    invalid_rows = [("d2", "b", "like", 20230230), (None, "b", "like", 20230102)]
    landing.deliver("action_log", *late_rows, *invalid_rows)

    top_products = products.stream_daily_top_products(spark, landing, out, length=1)
    assert_same_rows(top_products, [(20230101, "c", 1, 6, 1), (20230102, "b", 1, 1, 1)])
    assert_same_rows(
        stored(spark, out, "undated_actions").read(), [("d2", "b", "like", 20230230)]
    )


def test_newer_rating_replaces_older_and_stale_rating_is_ignored(spark, landing, out):
    assert movies.stream_movie_rating_stats(spark, landing, out).isEmpty()
    landing.deliver("ratings", (1, 7, 1.0, 10), (2, 7, 4.0, 10))
    movies.stream_movie_rating_stats(spark, landing, out)
    landing.deliver(
        "ratings", (1, 7, 3.0, 11), (2, 7, 5.0, 9), (2, 7, 5.0, None), (2, 7, 0.0, 99)
    )

    stats = movies.stream_movie_rating_stats(spark, landing, out)
    assert_same_rows(stats, [(7, 2, 3.5, 5.0, False)])


def test_neighbour_is_deleted_when_no_longer_similar(spark, landing, out):
    landing.deliver("ratings", (1, 7, 1.0), (2, 7, 1.0), (3, 8, 2.0))
    initial_neighbours = movies.stream_user_neighbours(spark, landing, out)
    landing.deliver("ratings", (2, 9, 5.0), (4, 8, 3.0))
    updated_neighbours = movies.stream_user_neighbours(spark, landing, out)

    assert_same_rows(initial_neighbours, [(1, 2, 1, 1.0), (2, 1, 1, 1.0)])
    assert_same_rows(updated_neighbours, [(3, 4, 1, 1.0), (4, 3, 1, 1.0)])


def test_pages_can_arrive_before_listing_and_newer_invalid_page_deletes_film(
    spark, landing, out
):
    landing.deliver("movie_pages", film_page(5, "a", 2020), film_page(6, "b", 2020))
    landing.deliver("listing_pages", listing(2, "b"), (3, "refused", None, ""))
    assert_same_rows(
        crawl.stream_movie_documents(spark, landing, out).select("id"), [("b",)]
    )

    landing.deliver("listing_pages", listing(1, "a", "b"))
    stale_page = film_page(4, "a", 1990)
    failed_fetch = (8, film_url("a"), None, None)
    landing.deliver("movie_pages", stale_page, failed_fetch, film_page(7, "b", "soon"))

    films = crawl.stream_movie_documents(spark, landing, out)
    assert_same_rows(films, [("a", "Film a", 2020, 7.5, [])])
    quarantined_df = (
        stored(spark, out, "set_aside_responses").read().select("fetch_id", "reason")
    )
    assert_same_rows(quarantined_df, [(3, "empty_body"), (7, "no_year")])


def test_streamed_films_match_batch_ingest_into_empty_store(
    spark, small_data, landing, out
):
    data = {
        **landing,
        **{t: f"{small_data}/{t}.parquet" for t in ("listing_pages", "movie_pages")},
    }
    crawl.stream_movie_documents(spark, data, out)

    expected = extraction.movie_crawl_ingest(spark, data).collect()
    assert expected
    assert_same_rows(stored(spark, out, "live_films").read(), expected)


def test_list_progress_handles_out_of_order_pages(spark, landing, out):
    def make_page(fetch_id, user, start, total_pages=None):
        return list_page(fetch_id, user, "wish", start, {}, total_pages)

    landing.deliver(
        "user_pages",
        make_page(1, "a", 30, 9),
        make_page(9, "b", 0, 2),
        make_page(3, "b", 60),
    )
    initial_progress = crawl.stream_list_progress(spark, landing, out).drop("list_type")
    late_pages = [
        make_page(4, "a", 0, 2),
        make_page(5, "a", "030"),
        make_page(2, "b", 0, 1),
        make_page(6, "c", 0),
    ]
    landing.deliver("user_pages", *late_pages, make_page(7, "d", "00", 1))
    updated_progress = crawl.stream_list_progress(spark, landing, out).drop("list_type")

    assert_same_rows(initial_progress, [("a", 1, None, False), ("b", 2, 2, False)])
    expected = [
        ("a", 2, 2, True),
        ("b", 2, 2, False),
        ("c", 1, 0, True),
        ("d", 1, None, False),
    ]
    assert_same_rows(updated_progress, expected)
