"""Tests for jobs that process stored crawl responses, including reruns and restarts."""

import json

import pytest

from tastekin.plans import crawling, extraction
from tests.film_site import (
    film_page,
    film_url,
    list_page,
    listing,
    person_url,
    profile_page,
)
from tests.support import assert_same_rows, stored, write_inputs

OLD_FILMS = [f"old{n}" for n in range(101)]


def watched(scores):
    return [{"id": film, "score": score} for film, score in scores.items()]


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    old_film_scores = dict.fromkeys(OLD_FILMS, 4)
    return write_inputs(
        tmp_path_factory.mktemp("crawl"),
        movie_docs=list(enumerate([*OLD_FILMS, "old0", "gem"])),
        user_docs=[
            {
                "doc_no": 1,
                "id": "vet",
                "collect_movie": watched(old_film_scores | {"gem": 5}),
            },
            {
                "doc_no": 2,
                "id": "idle",
                "collect_movie": watched({"old0": 4, "new": 1}),
            },
        ],
        listing_pages=[
            listing(1, "new", "early", "old0", "unfetched", "undated"),
            (2, "refused", None, "<html>"),
            listing(3, "new", "new", title="Renamed"),
        ],
        movie_pages=[
            film_page(1, "new", 1999),
            film_page(2, "new", 2012, "vet"),
            (3, film_url("new"), None, None),
            film_page(4, "early", 2011, "unreached"),
            film_page(5, "old0", 2020, "idle", "idle", "third"),
            film_page(6, "undated", "soon"),
            film_page(7, "gem", 2020, "far", "idle"),
        ],
        user_pages=[
            profile_page(1, "kim", "Kim"),
            profile_page(2, "vet", "Stored already"),
            profile_page(3, "refused", ""),
            list_page(4, "kim", "collect", 120, {"new": 5, "unknown": 3}),
            list_page(5, "kim", "collect", 30, old_film_scores),
            list_page(6, "kim", "wish", 0, {"old2": 1, "old0": 1}),
            profile_page(7, "bare", "No lists"),
        ],
        user_urls=[(f" {person_url('vet')}\r",)] * 3
        + [("",), (person_url("idle"),), ("other",)],
        api_requests=[(1, None, "movie_info", "gem"), (2, None, "movie_info", "")] * 2,
    )


def test_movie_ingest_appends_new_recent_films_idempotently(spark, crawl, out):
    added_df = extraction.movie_crawl_ingest(spark, crawl, out)
    table = stored(spark, out, "movie_docs")
    folders = table.folders()

    expected = [("new", "Renamed new", 2012, 7.5)]
    assert_same_rows(added_df.select("id", "title", "year", "rate"), expected)
    assert_same_rows(
        table.read().filter("doc_no > 102").select("id", "year"), [("new", "2012")]
    )
    rejected_df = (
        stored(spark, out, "set_aside_films").read().select("fetch_id", "reason")
    )
    assert_same_rows(rejected_df, [(2, "invalid_json"), (6, "no_year")])

    assert extraction.movie_crawl_ingest(spark, crawl, out).isEmpty()
    assert table.folders() == folders


def test_user_ingest_is_idempotent_and_keeps_known_films_in_page_order(
    spark, crawl, out
):
    added_df = extraction.user_crawl_ingest(spark, crawl, out)

    expected_kim = ("kim", [(film, 4) for film in OLD_FILMS], ["old2", "old0"], [])
    lists_df = added_df.select("id", "collect_movie", "wish_movie", "do_movie")
    assert_same_rows(lists_df, [expected_kim, ("bare", [], [], [])])
    rejected_df = (
        stored(spark, out, "set_aside_users").read().select("fetch_id", "reason")
    )
    assert_same_rows(rejected_df, [(3, "no_name")])

    assert extraction.user_crawl_ingest(spark, crawl, out).isEmpty()
    assert (
        stored(spark, out, "user_docs").read().select("doc_no").distinct().count() == 4
    )


def test_listing_ingest_counts_include_duplicate_films(spark, crawl):
    expected = [(1, True, 5, 2, 5), (2, False, 0, 0, 5), (3, True, 2, 2, 7)]
    assert_same_rows(extraction.listing_ingest_counts(spark, crawl), expected)


def test_discovers_user_urls_from_commenters_on_stored_films(spark, crawl, out):
    urls_df = crawling.discover_user_urls(spark, crawl, out)

    assert_same_rows(urls_df, [(person_url("idle"), 2), (person_url("far"), 1)])
    assert_same_rows(
        stored(spark, out, "discovered_urls").read(), urls_df.select("user_url")
    )


def test_crawl_reach_traverses_commenters_and_their_films(spark, crawl):
    expected = [("idle", 1, True), ("vet", 2, True), ("far", 3, False)]
    assert_same_rows(crawling.crawl_reach(spark, crawl, count=1), expected)


def test_crawl_frontier_jobs_read_specified_url_list(spark, crawl, out):
    pending = [(person_url("vet"), 2), ("other", 1)]
    pending_inputs = {"user_urls": f"{out}/user_urls"}
    assert_same_rows(crawling.resume_user_crawl(spark, crawl, out), pending)
    assert_same_rows(crawling.dedupe_url_list(spark, pending_inputs, out), pending)
    assert_same_rows(
        crawling.dedupe_url_list(spark, pending_inputs, out),
        [(u, 1) for u, _ in pending],
    )
    assert_same_rows(crawling.resume_user_crawl(spark, crawl, out), pending)
