"""Streaming jobs over stored crawler responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekin.functions.urls import DEFAULT_SITE, Site
from tastekin.operators import frontier, pages
from tastekin.operators.documents import FIRST_YEAR
from tastekin.session import default_parallelism
from tastekin.sources.workspace import InputLocations, Workspace
from tastekin.streaming.runner import (
    DEFAULT_NUM_BATCHES,
    MicroBatch,
    read_input_stream,
    process_available_batches,
)

_LIST = ["user_id", "list_type"]


def stream_movie_documents(
    spark: SparkSession,
    data: InputLocations,
    out: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Update ``live_films`` as search responses and film pages arrive in any order.

    A film is included while its latest listing links to a page whose latest fetch has a recent
    year, as set by ``first_year``. Invalid responses are quarantined in ``set_aside_responses``.
    """
    workspace = Workspace(spark, data, out)
    listing_pages, movie_pages = workspace.side_by_side(
        lambda: read_input_stream(workspace, "listing_pages", batches).drop(
            "fetched_at"
        ),
        lambda: read_input_stream(workspace, "movie_pages", batches).drop("fetched_at"),
    )
    listings = pages.parse_listings(listing_pages)
    details = pages.film_details(
        movie_pages.filter("html IS NOT NULL").repartition(default_parallelism(spark))
    )
    parsed = listings.withColumn("is_listing", F.lit(True)).unionByName(
        details.withColumn("is_listing", F.lit(False)), allowMissingColumns=True
    )
    listings_table = workspace.table("listed_films")
    details_table = workspace.table("film_details")
    quarantine_table = workspace.table("set_aside_responses")
    schema = pages.build_film_documents(
        pages.listed_films(listings), details, first_year
    ).schema
    films_table = workspace.table("live_films", schema)

    def process_batch(batch: MicroBatch) -> None:
        new_listings = batch.rows.filter("is_listing").select(listings.columns)
        new_details = batch.rows.filter("NOT is_listing").select(details.columns)
        latest_listings = pages.get_latest_listings(pages.listed_films(new_listings))
        invalid = pages.unusable_listings(new_listings).union(
            pages.quarantine_undated_films(new_details)
        )
        latest_first = [F.desc("fetch_id")]
        upserted_listings, upserted_details, _ = workspace.side_by_side(
            lambda: batch.keep_first(
                listings_table,
                latest_listings,
                ["id"],
                [*latest_first, F.desc("position")],
            ),
            lambda: batch.keep_first(details_table, new_details, ["url"], latest_first),
            lambda: batch.append(quarantine_table, invalid),
        )
        listings_with_new_details = batch.touched(
            listings_table.read(), upserted_details, ["url"]
        )
        affected_listings = upserted_listings.unionByName(
            listings_with_new_details
        ).distinct()
        affected_details = batch.touched(
            details_table.read(), affected_listings, ["url"]
        )
        updated_films = pages.build_film_documents(
            affected_listings, affected_details, first_year
        )
        batch.upsert(films_table, updated_films, ["id"], clear=affected_listings)

    process_available_batches(workspace, "live_films", parsed, process_batch)
    return films_table.read().select("id", "title", "year", "rate", "directors")


def stream_list_progress(
    spark: SparkSession,
    data: InputLocations,
    out: str | None = None,
    *,
    site: str = DEFAULT_SITE,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Track the crawl progress of each user's lists in ``list_progress`` as pages arrive."""
    workspace = Workspace(spark, data, out)
    fetches = read_input_stream(workspace, "user_pages", batches).filter(
        "html IS NOT NULL"
    )
    # Only a list's first page has the page count, so skip parsing the HTML of the others.
    fetches = pages.filter_list_pages(fetches, Site(site)).selectExpr(
        *_LIST,
        "start",
        "IF(is_first, fetch_id, NULL) AS first_id",
        "IF(is_first, html, '') html",
    )
    updates = (
        pages.parse_page_totals(fetches)
        .groupBy(*_LIST, "start")
        .agg(F.max_by("total_pages", "first_id").alias("total_pages"))
    )
    fetched_pages_table = workspace.table("fetched_list_pages")
    progress_table = workspace.table(
        "list_progress",
        "user_id string, list_type string, pages bigint, total_pages int, complete boolean",
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.upsert(fetched_pages_table, batch.rows, [*_LIST, "start"])
        affected_pages = batch.touched(fetched_pages_table.read(), batch.rows, _LIST)
        batch.upsert(progress_table, frontier.list_progress(affected_pages), _LIST)

    process_available_batches(workspace, "list_progress", updates, process_batch)
    return progress_table.read()
