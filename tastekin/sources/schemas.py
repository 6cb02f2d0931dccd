"""Declared schemas of the input tables. Schema inference is never used."""

_FETCH_COLUMNS = "fetch_id bigint, url string, fetched_at timestamp"

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, timestamp bigint",
    "movies": "movie_id bigint, title string, genres string",
    "csv_lines": "file_name string, line_no bigint, line string",
    "matrix_rows": (
        "panel_id bigint, row_no bigint, rating_row array<double>, weight_row array<double>"
    ),
    "action_log": "imei string, product_id string, action string, date int",
    "listing_pages": f"{_FETCH_COLUMNS}, body string",
    "movie_pages": f"{_FETCH_COLUMNS}, html string",
    "user_pages": f"{_FETCH_COLUMNS}, html string",
    "movie_docs": (
        "doc_no bigint, id string, title string, cover string, year string, rate string, "
        "runtime string, language string, country_or_region string, aliases string, "
        "directors array<string>, screenwriters array<string>, casts array<string>, "
        "types array<string>, tags array<string>, synopsis array<string>"
    ),
    "user_docs": (
        "doc_no bigint, id string, name string, signature string, userface string, "
        "permanent_residence string, collect_movie array<struct<id:string,score:int>>, "
        "wish_movie array<string>, do_movie array<string>"
    ),
    "user_urls": "line string",
    "api_requests": (
        "request_id bigint, requested_at timestamp, route string, doc_id string, "
        "user_id bigint, movie_id bigint"
    ),
}
