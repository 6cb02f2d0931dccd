"""Jobs that manage the crawl frontier. URL lists are stored as text, one URL per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekin.functions.urls import DEFAULT_SITE, Site
from tastekin.operators import documents, frontier, graphs, pages
from tastekin.operators.frontier import SEED_FILM_COUNT
from tastekin.operators.joins import explode_range
from tastekin.operators.pages import COMMENTERS_PER_FILM
from tastekin.plans.extraction import read_parsed_listings
from tastekin.sources.scratch import stage
from tastekin.sources.workspace import InputLocations, Workspace

_PAGE = ("fetch_id", "url", "html")


def crawl_start_films(
    spark: SparkSession,
    data: InputLocations,
    *,
    count: int = SEED_FILM_COUNT,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Select the earliest stored films as seeds for user discovery."""
    films = Workspace(spark, data).read("movie_docs", "doc_no", "id", "title")
    url = Site(site).film_url("id").alias("url")
    return frontier.get_seed_films(films, count).select("id", "position", "title", url)


def discover_user_urls(
    spark: SparkSession,
    data: InputLocations,
    out: str | None = None,
    *,
    per_film: int = COMMENTERS_PER_FILM,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Find users to crawl among the first commenters on the pages of stored films.

    Writes their profile URLs to ``discovered_urls``.
    """
    workspace = Workspace(spark, data, out)
    film_urls = (
        workspace.read("movie_docs")
        .select(Site(site).film_url("id").alias("url"))
        .distinct()
    )
    film_pages = pages.get_latest_pages(
        workspace.read("movie_pages", *_PAGE), film_urls
    )
    commenter_links = pages.commenters(film_pages.select("fetch_id", "html"), per_film)
    discovered_urls = stage(
        commenter_links.groupBy("user_url").agg(
            F.count_distinct("fetch_id").alias("films")
        )
    )
    workspace.text("discovered_urls").replace(discovered_urls.select("user_url"))
    return discovered_urls


def dedupe_url_list(
    spark: SparkSession, data: InputLocations, out: str | None = None
) -> DataFrame:
    """Trim and deduplicate the URLs in the crawl queue.

    Writes the text list ``user_urls``. To continue from it, pass it as the next job's input.
    """
    workspace = Workspace(spark, data, out)
    url_counts = stage(frontier.count_urls(workspace.read("user_urls")))
    workspace.text("user_urls").replace(url_counts.select("url"))
    return url_counts


def resume_user_crawl(
    spark: SparkSession,
    data: InputLocations,
    out: str | None = None,
    *,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Remove one matching entry from the crawl queue for each stored user document.

    Writes the text list ``user_urls``. To continue from it, pass it as the next job's input.
    """
    workspace = Workspace(spark, data, out)
    url_counts = frontier.count_urls(workspace.read("user_urls"))
    pending = stage(
        frontier.subtract_stored_users(
            url_counts, workspace.read("user_docs"), Site(site)
        )
    )
    workspace.text("user_urls").replace(
        explode_range(pending, "remaining", "copy").select("url")
    )
    return pending


def plan_list_pages(
    spark: SparkSession,
    data: InputLocations,
    out: str | None = None,
    *,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Generate each list's page URLs and write the unfetched ones to ``pending_list_urls``."""
    workspace = Workspace(spark, data, out)
    fetches = workspace.read("user_pages", *_PAGE)
    first_pages = pages.get_latest_pages(
        pages.filter_list_pages(fetches, Site(site)).filter("is_first")
    )
    planned_pages = frontier.expand_list_pages(
        pages.parse_page_totals(first_pages), Site(site)
    )
    fetched_urls = frontier.get_fetched_urls(fetches).withColumn("fetched", F.lit(True))
    plan = planned_pages.join(fetched_urls, "url", "left")
    plan = stage(
        plan.selectExpr(*planned_pages.columns, "fetched IS NOT NULL AS fetched")
    )
    workspace.text("pending_list_urls").replace(
        plan.filter("NOT fetched").select("url")
    )
    return plan


def resume_movie_crawl(
    spark: SparkSession, data: InputLocations, out: str | None = None
) -> DataFrame:
    """Find unfetched search and film pages and write their URLs to ``pending_film_urls``."""
    workspace = Workspace(spark, data, out)
    listings = read_parsed_listings(workspace)
    missing_listings = frontier.find_missing_listings(listings).selectExpr(
        "'listing' AS kind", "url"
    )
    missing_films = frontier.find_missing_film_pages(
        listings, workspace.read("movie_pages"), workspace.read("movie_docs")
    )
    pending = stage(
        missing_listings.union(missing_films.selectExpr("'film' AS kind", "url"))
    )
    workspace.text("pending_film_urls").replace(pending.select("url"))
    return pending


def crawl_reach(
    spark: SparkSession,
    data: InputLocations,
    *,
    count: int = SEED_FILM_COUNT,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Compute each user's crawl depth, traversing from films to commenters to watched films."""
    workspace = Workspace(spark, data)
    site_urls = Site(site)
    users = workspace.read("user_docs", "doc_no", "id", "collect_movie")
    commenter_links = pages.commenters(
        pages.get_latest_pages(workspace.read("movie_pages", *_PAGE))
    )
    comment_edges = commenter_links.select(
        site_urls.profile_id("user_url"), site_urls.film_id("url")
    )
    comment_edges, watched_edges = workspace.side_by_side(
        lambda: stage(comment_edges.toDF("user_id", "item_id").dropna()),
        lambda: stage(
            documents.explode_watched_entries(users).select("user_id", "item_id")
        ),
    )
    seed_films = frontier.get_seed_films(
        workspace.read("movie_docs", "doc_no", "id"), count
    )
    reached_users = graphs.reach(
        seed_films.selectExpr("id AS item_id"), comment_edges, watched_edges
    )
    stored_users = documents.distinct_ids(users, "user_id").withColumn(
        "stored", F.lit(True)
    )
    return reached_users.join(stored_users, "user_id", "left").fillna(False, "stored")
