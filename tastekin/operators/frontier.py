"""Compute the crawl frontier: the URLs that still need to be fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastekin.functions.text import strip
from tastekin.functions.urls import (
    LIST_PAGE_SIZE,
    LISTING_PAGE_SIZE,
    MAX_LISTING_PAGES,
    Site,
    parse_search_url,
)
from tastekin.operators.documents import get_earliest_documents, filter_not_stored
from tastekin.operators.joins import join_lookup
from tastekin.operators.pages import listed_films

# Number of stored films whose pages seed the user crawl.
SEED_FILM_COUNT = 500

_LIST_KEY = ["user_id", "list_type"]


def count_urls(lines: DataFrame) -> DataFrame:
    """Count each stripped, non-empty line as ``url, copies``, with no other normalisation."""
    urls = lines.select(strip("line").alias("url")).filter("url != ''")
    return urls.groupBy("url").agg(F.count("*").alias("copies"))


def subtract_stored_users(urls: DataFrame, users: DataFrame, site: Site) -> DataFrame:
    """Return ``url, remaining`` after subtracting each profile URL's stored document count."""
    stored_counts = users.groupBy(site.profile_url("id").alias("url")).count()
    joined = urls.join(stored_counts, "url", "left")
    return joined.selectExpr("url", "copies - coalesce(count, 0) AS remaining").filter(
        "remaining > 0"
    )


def get_seed_films(films: DataFrame, count: int = SEED_FILM_COUNT) -> DataFrame:
    """Return the earliest documents of the first ``count`` stored films, with a ``position``."""
    earliest = get_earliest_documents(films).orderBy("doc_no").limit(count)
    return earliest.withColumn(
        "position", F.row_number().over(Window.orderBy("doc_no"))
    )


def get_fetched_urls(fetches: DataFrame) -> DataFrame:
    return fetches.filter("html IS NOT NULL").select("url").distinct()


def expand_list_pages(lists: DataFrame, site: Site) -> DataFrame:
    """Expand each list's ``total_pages`` into the ``start`` offset and ``url`` of each page."""
    offsets = f"sequence(0, (total_pages - 1) * {LIST_PAGE_SIZE}, {LIST_PAGE_SIZE})"
    pages = lists.filter("total_pages > 0").selectExpr(
        *_LIST_KEY, f"explode({offsets}) AS start", "total_pages"
    )
    return pages.withColumn("url", site.list_url(*_LIST_KEY, "start"))


def list_progress(pages: DataFrame) -> DataFrame:
    """Return each list's ``pages``, ``total_pages`` and whether all expected pages are present.

    The input has one row per list and ``start``; only first pages have ``total_pages``.
    """
    totals = pages.filter("total_pages IS NOT NULL").select(*_LIST_KEY, "total_pages")
    is_expected = (
        f"start % {LIST_PAGE_SIZE} = 0 AND start < total_pages * {LIST_PAGE_SIZE}"
    )
    return (
        join_lookup(pages.drop("total_pages"), totals, _LIST_KEY, "left")
        .groupBy(*_LIST_KEY)
        .agg(
            F.expr("count(*) AS pages"),
            F.expr("max(total_pages) AS total_pages"),
            F.expr(f"count_if({is_expected}) <=> max(total_pages) AS complete"),
        )
    )


def find_missing_listings(
    listings: DataFrame, pages_per_search: int = MAX_LISTING_PAGES
) -> DataFrame:
    """Return the ``url`` of each expected search page that has no usable response.

    Pagination stops at the first empty page of each search.
    """
    max_offset = (pages_per_search - 1) * LISTING_PAGE_SIZE
    searches = (
        listings.withColumns(parse_search_url("url"))
        .filter("search IS NOT NULL")
        .groupBy("search")
        .agg(
            F.expr(f"least({max_offset}, min(IF(size(data) = 0, start, NULL))) AS last")
        )
    )
    offsets = F.expr(f"explode(sequence(0, last, {LISTING_PAGE_SIZE}))")
    expected = searches.withColumn("start", offsets).selectExpr(
        "concat(search, start) AS url"
    )
    return expected.join(
        listings.filter("data IS NOT NULL").select("url").distinct(), "url", "anti"
    )


def find_missing_film_pages(
    listings: DataFrame, fetches: DataFrame, films: DataFrame
) -> DataFrame:
    """Return the ``url`` of each listed film that is neither stored nor fetched."""
    listed = listed_films(listings).filter("id IS NOT NULL AND url IS NOT NULL")
    candidate_urls = filter_not_stored(listed, "id", films).select("url").distinct()
    return candidate_urls.join(get_fetched_urls(fetches), "url", "left_anti")
