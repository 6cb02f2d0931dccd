"""Jobs that extract fields from stored crawler responses and build film and user documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekin.functions.urls import DEFAULT_SITE, Site
from tastekin.operators import documents, pages
from tastekin.operators.documents import FIRST_YEAR
from tastekin.operators.ranking import with_running_total
from tastekin.sources.scratch import stage
from tastekin.sources.store import StoredTable
from tastekin.sources.workspace import InputLocations, Workspace

_PAGE = ("fetch_id", "url", "html")


def extract_listings(
    spark: SparkSession, data: InputLocations, out: str | None = None
) -> DataFrame:
    """Explode stored search responses into one row per listed film.

    Writes invalid responses and their rejection reasons to ``unusable_listings``.
    """
    workspace = Workspace(spark, data, out)
    listings = read_parsed_listings(workspace)
    workspace.result("unusable_listings").replace(pages.unusable_listings(listings))
    return pages.listed_films(listings)


def extract_movie_details(spark: SparkSession, data: InputLocations) -> DataFrame:
    """Extract the twelve detail fields from the latest fetch of each stored film page."""
    fetches = Workspace(spark, data).read("movie_pages", *_PAGE)
    return pages.film_details(pages.get_latest_pages(fetches).drop("fetch_id"))


def extract_profiles(
    spark: SparkSession, data: InputLocations, *, site: str = DEFAULT_SITE
) -> DataFrame:
    """Extract the id, name, signature, residence and avatar from each stored profile page."""
    fetches = pages.filter_profile_pages(
        Workspace(spark, data).read("user_pages", *_PAGE), Site(site)
    )
    profiles = pages.profiles(pages.get_latest_pages(fetches).select("id", "html"))
    return profiles.select("id", "name", "signature", "permanent_residence", "userface")


def extract_list_entries(
    spark: SparkSession, data: InputLocations, *, site: str = DEFAULT_SITE
) -> DataFrame:
    """Extract films and scores from each stored page of the watched, wish and watching lists."""
    fetches = pages.filter_list_pages(
        Workspace(spark, data).read("user_pages", *_PAGE), Site(site)
    )
    entries = pages.list_entries(pages.get_latest_pages(fetches))
    return entries.select(
        "url", "position", "user_id", "list_type", "start", "film_id", "score"
    )


def listing_ingest_counts(
    spark: SparkSession, data: InputLocations, *, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Count listed and retained films per search response, with a running total of listed films."""
    workspace = Workspace(spark, data)
    listings = read_parsed_listings(workspace)
    years = pages.parse_film_years(
        pages.get_latest_pages(workspace.read("movie_pages", *_PAGE))
    )
    recent_urls = years.filter(F.col("year") >= first_year).select("url")
    retained_counts = (
        pages.listed_films(listings)
        .join(recent_urls, "url")
        .groupBy("fetch_id")
        .count()
    )
    listed_counts = listings.selectExpr(
        "fetch_id",
        "data IS NOT NULL AS usable",
        "coalesce(array_size(data), 0L) AS listed",
    )
    running_totals = with_running_total(
        listed_counts, [], ["fetch_id"], "listed", "listed_so_far"
    )
    return running_totals.join(retained_counts, "fetch_id", "left").selectExpr(
        *listed_counts.columns, "coalesce(count, 0L) AS kept", "listed_so_far"
    )


def movie_crawl_ingest(
    spark: SparkSession,
    data: InputLocations,
    out: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Append recent listed films that are missing from the film store, and return them.

    The ``movie_docs`` store starts as a copy of the input. Invalid listings and pages without a
    year are quarantined in ``set_aside_films``. Idempotent: a rerun writes nothing to the store.
    """
    workspace = Workspace(spark, data, out)
    store = workspace.working_copy("movie_docs")
    return append_documents(
        store, extract_new_films(workspace, store.read(), first_year)
    )


def user_crawl_ingest(
    spark: SparkSession,
    data: InputLocations,
    out: str | None = None,
    *,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Append crawled users who are missing from the user store, and return them.

    Their lists are filtered to stored films. The ``user_docs`` store starts as a copy of the input.
    Profiles without a name are quarantined in ``set_aside_users``. Reruns are idempotent.
    """
    workspace = Workspace(spark, data, out)
    store = workspace.working_copy("user_docs")
    films = workspace.read("movie_docs", "id")
    return append_documents(
        store, extract_new_users(workspace, store.read(), films, Site(site))
    )


def read_parsed_listings(workspace: Workspace) -> DataFrame:
    return pages.parse_listings(
        workspace.read("listing_pages", "fetch_id", "url", "body")
    )


def extract_new_films(
    workspace: Workspace, stored_docs: DataFrame, first_year: int
) -> DataFrame:
    """Build documents for crawled films not in ``stored_docs``; quarantine invalid responses."""
    listings = read_parsed_listings(workspace)
    details = stage(
        pages.film_details(
            pages.get_latest_pages(workspace.read("movie_pages", *_PAGE))
        )
    )
    quarantined = pages.unusable_listings(listings).union(
        pages.quarantine_undated_films(details)
    )
    workspace.result("set_aside_films").replace(quarantined)
    new_films = documents.filter_not_stored(
        pages.get_latest_listings(pages.listed_films(listings)), "id", stored_docs
    )
    return pages.build_film_documents(new_films, details, first_year)


def extract_new_users(
    workspace: Workspace, stored_docs: DataFrame, films: DataFrame, site: Site
) -> DataFrame:
    """Build documents for crawled users not in ``stored_docs``; quarantine nameless profiles."""
    fetches = workspace.read("user_pages", *_PAGE)
    profiles = stage(
        pages.profiles(
            pages.get_latest_pages(pages.filter_profile_pages(fetches, site))
        )
    )
    workspace.result("set_aside_users").replace(
        pages.quarantine_nameless_profiles(profiles)
    )
    valid_profiles = profiles.filter("name IS NOT NULL").drop("fetch_id", "url")
    new_users = documents.filter_not_stored(valid_profiles, "id", stored_docs)
    list_pages = pages.get_latest_pages(
        pages.filter_list_pages(fetches, site), new_users.selectExpr("id user_id")
    )
    entries = documents.filter_stored(pages.list_entries(list_pages), "film_id", films)
    return documents.assemble_users(new_users, entries)


def append_documents(store: StoredTable, new: DataFrame) -> DataFrame:
    """Append any documents whose id is not already in the store, and return them."""
    stored_docs = store.read()
    new = stage(documents.filter_not_stored(new, "id", stored_docs))
    if not new.isEmpty():
        store.append(documents.assign_doc_numbers(new, stored_docs))
    return new
