"""Build responses for batches of lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.operators.joins import join_lookup
from tastekin.operators.ranking import with_row_number

# Response status codes: document found, id missing, and document not found.
FOUND, NO_ID, NOT_FOUND = 200, 403, 404


def select_route_requests(requests: DataFrame, route: str, *columns: str) -> DataFrame:
    """Return the distinct values of ``columns`` among the requests for ``route``."""
    return requests.filter(F.col("route") == route).select(*columns).distinct()


def lookup_documents(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Look up each request's ``doc_id`` and add a status ``code`` and the ``document``.

    ``documents`` must have one row per ``id``.
    """
    documents_by_id = documents.filter("id != ''").selectExpr(
        "id AS doc_id", "struct(*) AS document"
    )
    status_code = (
        F.when(F.expr("coalesce(doc_id, '') = ''"), NO_ID)
        .when(F.isnull("document.id"), NOT_FOUND)
        .otherwise(FOUND)
    )
    responses = join_lookup(requests, documents_by_id, "doc_id", "left")
    return responses.select(*requests.columns, status_code.alias("code"), "document")


def paginate_ids(ids: DataFrame, page_size: int) -> DataFrame:
    """Paginate distinct ``route, id`` rows into sorted ``ids`` arrays, with a 1-based ``page``."""
    if page_size < 1:
        raise ValueError(f"a page must hold at least one id, got {page_size}")
    page = F.ceil(F.col("place") / page_size).alias("page")
    numbered_ids = with_row_number(ids, ["route"], ["id"], "place")
    return numbered_ids.groupBy("route", page).agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )


def to_json_lines(df: DataFrame) -> DataFrame:
    """Serialise each row as a JSON object, including null fields."""
    return df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("json")
    )
