"""URL builders and parsers for the crawled film site."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SITE = "https://films.example"

# URL path segments for a user's watched, want-to-watch and currently-watching lists.
LIST_TYPES = ("collect", "wish", "do")
# Pagination: entries per user list page, films per search page, and maximum pages per search.
LIST_PAGE_SIZE = 30
LISTING_PAGE_SIZE = 20
MAX_LISTING_PAGES = 100

_OFFSET_PATTERN = r"([0-9]{1,9})\z"


@dataclass(frozen=True)
class Site:
    """Converts between ids and URLs. Parsers return null for URLs that do not match."""

    root: str = DEFAULT_SITE

    def film_url(self, film_id: str) -> Column:
        return F.concat(F.lit(f"{self.root}/subject/"), film_id, F.lit("/"))

    def profile_url(self, user_id: str) -> Column:
        return F.concat(F.lit(f"{self.root}/people/"), user_id, F.lit("/"))

    def list_url(self, user_id: str, list_type: str, start: str) -> Column:
        offset = F.col(start).cast("string")
        return F.concat(self.profile_url(user_id), list_type, F.lit("?start="), offset)

    def film_id(self, url: str) -> Column:
        return _extract_group(url, rf"\A{re.escape(self.root)}/subject/(.+)/\z", 1)

    def profile_id(self, url: str) -> Column:
        return _extract_group(url, rf"{self._person}\z", 1)

    def list_parts(self, url: str) -> dict[str, Column]:
        """Parse a list page URL into ``user_id``, ``list_type`` and ``start``."""
        pattern = rf"{self._person}({'|'.join(LIST_TYPES)})\?start={_OFFSET_PATTERN}"
        return {
            "user_id": _extract_group(url, pattern, 1),
            "list_type": _extract_group(url, pattern, 2),
            "start": _extract_group(url, pattern, 3).cast("int"),
        }

    @property
    def _person(self) -> str:
        return rf"\A{re.escape(self.root)}/people/([^/]+)/"


def parse_search_url(url: str) -> dict[str, Column]:
    """Split a listing URL into its ``search`` prefix, ending in ``start=``, and ``start`` value."""
    pattern = rf"(?s)\A(.*start=){_OFFSET_PATTERN}"
    return {
        "search": _extract_group(url, pattern, 1),
        "start": _extract_group(url, pattern, 2).cast("int"),
    }


def _extract_group(url: str, pattern: str, index: int) -> Column:
    return F.nullif(F.regexp_extract(url, pattern, index), F.lit(""))
