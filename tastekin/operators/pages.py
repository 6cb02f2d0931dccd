"""Extract fields from stored crawler responses: search listings, film, profile and list pages.

Extractors keep every column except ``html`` and support both batch and streaming DataFrames.
Malformed responses never raise; fields that cannot be parsed are null or empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastekin.functions.markup import Selector, extract_html_fields
from tastekin.functions.numbers import parse_decimal, parse_digits
from tastekin.functions.text import (
    is_valid_json,
    extract_json_array,
    strip,
    strip_first_and_last_char,
)
from tastekin.functions.urls import Site
from tastekin.operators.joins import join_lookup
from tastekin.operators.ranking import first_per_group
from tastekin.session import shuffle_tasks

# Number of profile links to extract from the comments on each film page.
COMMENTERS_PER_FILM = 2


def _select_by_class(name: str, **conditions: Selector | str) -> Selector:
    return Selector(attr=("class", name), **conditions)


_INFO_SELECTOR = Selector(attr=("id", "info"))


def _select_text_after(label: str) -> Selector:
    return Selector(reads=label, within=_INFO_SELECTOR, take="tail")


def _select_links_after(label: str) -> Selector:
    return Selector(
        "a", under=Selector(after=Selector(reads=label, within=_INFO_SELECTOR))
    )


# HTML selectors for each field. The Chinese labels mean, in order: country or region,
# language, also known as, screenwriters, cast.
FILM_FIELDS = {
    "year": _select_by_class("year"),
    "rate": Selector(attr=("property", "v:average")),
    "runtime": Selector(attr=("property", "v:runtime"), within=_INFO_SELECTOR),
    "country_or_region": _select_text_after("制片国家/地区:"),
    "language": _select_text_after("语言:"),
    "aliases": _select_text_after("又名:"),
    "screenwriters": _select_links_after("编剧"),
    "casts": _select_links_after("主演"),
    "directors": Selector(attr=("rel", "v:directedBy"), within=_INFO_SELECTOR),
    "types": Selector(attr=("property", "v:genre"), within=_INFO_SELECTOR),
    "tags": Selector("a", under=_select_by_class("tags-body")),
    "full_synopsis": _select_by_class("all hidden"),
    "short_synopsis": Selector(attr=("property", "v:summary")),
}
PROFILE_FIELDS = {
    "name": Selector("h1", under=_select_by_class("info")),
    "signature": _select_by_class(
        "signature_display pl", within=_select_by_class("info")
    ),
    "userface": Selector("img", under=_select_by_class("basic-info"), take="@src"),
    "permanent_residence": Selector("a", under=_select_by_class("user-info")),
}
COMMENTER_LINK_SELECTOR = Selector(
    "a",
    under=_select_by_class("comment-info", within=_select_by_class("comment-item")),
    take="@href",
)
PAGE_TOTAL_SELECTOR = _select_by_class("thispage", take="@data-total-page")
ENTRY_ID_SELECTOR = Selector(prefix=("id", "list"), take="@id")
ENTRY_STARS_SELECTOR = Selector(
    prefix=("id", "list"), take=Selector(prefix=("class", "rating"), take="@class")
)

_LISTED_FIELDS = ("id", "title", "url", "cover")


def get_latest_pages(
    fetches: DataFrame, filter_keys: DataFrame | None = None
) -> DataFrame:
    """Return the latest fetch with a response for each URL, partitioned evenly for parsing.

    If ``filter_keys`` is given, only fetches matching one of its rows are considered. The latest
    fetch ids are selected without shuffling any HTML. The HTML is then shuffled once, by a unique
    key, so frequently fetched URLs do not cause skew.
    """
    responses = fetches.filter("html IS NOT NULL")
    eligible = (
        responses
        if filter_keys is None
        else join_lookup(responses, filter_keys, filter_keys.columns, "left_semi")
    )
    latest_ids = (
        eligible.groupBy("url").agg(F.max("fetch_id").alias("fetch_id")).drop("url")
    )
    tasks = shuffle_tasks(fetches.sparkSession)
    return responses.repartition(tasks, "fetch_id").join(
        latest_ids, "fetch_id", "left_semi"
    )


def parse_listings(fetches: DataFrame) -> DataFrame:
    """Replace ``body`` with its parsed ``data`` array, recording any failure in ``problem``."""
    failure_reason = (
        F.when(F.col("data").isNotNull(), None)
        .when(F.expr("coalesce(trim(body), '') = ''"), "empty_body")
        .when(is_valid_json("body"), "no_data_array")
        .otherwise("invalid_json")
    )
    parsed = fetches.withColumn("data", extract_json_array("body", "data"))
    return parsed.withColumn("problem", failure_reason).drop("body")


def listed_films(listings: DataFrame) -> DataFrame:
    """Explode parsed listings into ``fetch_id, position, id, title, url, cover`` rows."""
    elements = listings.select(
        "fetch_id", F.posexplode("data").alias("position", "element")
    )
    fields = F.json_tuple("element", *_LISTED_FIELDS).alias(*_LISTED_FIELDS)
    return elements.select("fetch_id", "position", fields)


def get_latest_listings(films: DataFrame) -> DataFrame:
    """Return each film's latest listing with a non-null ``id`` and ``url``."""
    valid_films = films.filter("id IS NOT NULL AND url IS NOT NULL")
    return first_per_group(
        valid_films, ["id"], [F.desc("fetch_id"), F.desc("position")]
    )


def parse_film_years(pages: DataFrame) -> DataFrame:
    """Extract only the ``year`` from film pages."""
    return extract_html_fields(pages, year=FILM_FIELDS["year"]).withColumn(
        "year", _parse_year()
    )


def film_details(pages: DataFrame) -> DataFrame:
    """Extract the twelve detail fields from film pages."""
    return extract_html_fields(pages, **FILM_FIELDS).select(
        *pages.drop("html").columns,
        _parse_year().alias("year"),
        parse_decimal(_first("rate")).alias("rate"),
        _first("runtime").alias("runtime"),
        *[
            strip(_first(name)).alias(name)
            for name in ("language", "country_or_region", "aliases")
        ],
        *("directors", "screenwriters", "casts", "types", "tags"),
        F.expr(
            "IF(size(full_synopsis) > 0, full_synopsis, short_synopsis) AS synopsis"
        ),
    )


def build_film_documents(
    listings: DataFrame, details: DataFrame, min_year: int
) -> DataFrame:
    """Join film listings to their page details, keeping films from ``min_year`` onwards."""
    recent_details = details.filter(F.col("year") >= min_year).drop("fetch_id")
    return listings.select(*_LISTED_FIELDS).join(recent_details, "url").drop("url")


def commenters(pages: DataFrame, per_page: int = COMMENTERS_PER_FILM) -> DataFrame:
    """Return one row with a ``user_url`` for each film page's first ``per_page`` commenters."""
    links = extract_html_fields(pages, links=COMMENTER_LINK_SELECTOR)
    return links.withColumn("user_url", F.explode(F.slice("links", 1, per_page))).drop(
        "links"
    )


def filter_profile_pages(fetches: DataFrame, site: Site) -> DataFrame:
    """Filter fetches to profile pages and add the user's ``id``."""
    return fetches.withColumn("id", site.profile_id("url")).filter("id IS NOT NULL")


def profiles(pages: DataFrame) -> DataFrame:
    """Extract the name, signature, avatar and residence from profile pages."""
    fields = {name: _first(name) for name in PROFILE_FIELDS}
    fields["name"] = strip(fields["name"])
    return extract_html_fields(pages, **PROFILE_FIELDS).withColumns(fields)


def filter_list_pages(fetches: DataFrame, site: Site) -> DataFrame:
    """Filter fetches to list pages and add ``user_id, list_type, start`` and ``is_first``."""
    url_parts = site.list_parts("url") | {"is_first": F.col("url").endswith("start=0")}
    return fetches.withColumns(url_parts).filter("user_id IS NOT NULL")


def parse_page_totals(pages: DataFrame) -> DataFrame:
    """Extract ``total_pages`` from each list page's paginator; 0 if missing or unparseable."""
    total_pages = F.coalesce(parse_digits(_first("total_pages"), 1, 4), F.lit(0))
    return extract_html_fields(pages, total_pages=PAGE_TOTAL_SELECTOR).withColumn(
        "total_pages", total_pages
    )


def list_entries(pages: DataFrame) -> DataFrame:
    """Extract ``position, film_id, score`` for every entry on list pages.

    Only watched lists have scores, parsed from a CSS class such as ``rating4-t``; 0 means unrated.
    """
    passthrough_columns = pages.drop("html").columns
    entries = extract_html_fields(
        pages, ids=ENTRY_ID_SELECTOR, stars=ENTRY_STARS_SELECTOR
    ).selectExpr(
        *passthrough_columns, "posexplode(arrays_zip(ids, stars)) AS (position, entry)"
    )
    score = F.coalesce(parse_digits(F.substring("entry.stars", 7, 1), 1, 1), F.lit(0))
    return entries.select(
        *passthrough_columns,
        "position",
        F.expr("substring(entry.ids, length('list') + 1) AS film_id"),
        F.when(F.col("list_type") == "collect", score).alias("score"),
    )


def unusable_listings(listings: DataFrame) -> DataFrame:
    return _to_quarantine_records(
        listings.filter("problem IS NOT NULL"), "listing_pages", "problem"
    )


def quarantine_undated_films(details: DataFrame) -> DataFrame:
    return _to_quarantine_records(
        details.filter("year IS NULL"), "movie_pages", "'no_year'"
    )


def quarantine_nameless_profiles(user_profiles: DataFrame) -> DataFrame:
    return _to_quarantine_records(
        user_profiles.filter("name IS NULL"), "user_pages", "'no_name'"
    )


def _to_quarantine_records(
    fetches: DataFrame, table: str, reason_sql: str
) -> DataFrame:
    return fetches.selectExpr(
        f"'{table}' AS source", "fetch_id", "url", f"{reason_sql} AS reason"
    )


def _first(array_column: str) -> Column:
    return F.get(array_column, 0)


def _parse_year() -> Column:
    return parse_digits(strip_first_and_last_char(_first("year")), 4, 4)
