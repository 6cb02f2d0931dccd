"""DuckDB reference queries for the loading jobs."""

from tastekin.plans.common_sql import RATED_CTE, RATER_COUNTS_CTE, VALID_RATING_FILTER

_QUOTED_FIELD_PATTERN = '"(?:[^"]|"")*"'

_FIELDS_CTES = f"""split_lines AS (
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(line || ',', '({_QUOTED_FIELD_PATTERN}|[^,]*),', 1),
        lambda f: if(regexp_full_match(f, '{_QUOTED_FIELD_PATTERN}'), replace(f[2:-2], '""', '"'), f)) AS fields
    FROM csv_lines WHERE line_no <> 1 AND trim(line, ' ') <> '')"""


def _parse_number_sql(
    position: int, data_type: str = "BIGINT", pattern: str = "[0-9]+"
) -> str:
    field_expr = f"trim(fields[{position}], ' ')"
    return f"if(regexp_full_match({field_expr}, '{pattern}'), try_cast({field_expr} AS {data_type}), NULL)"


RATING_LINES_CTES = f"""{_FIELDS_CTES},
rating_lines AS (
    SELECT file_name, line_no, {_parse_number_sql(1)} AS user_id, {_parse_number_sql(2)} AS movie_id,
        {_parse_number_sql(3, "DOUBLE", "[0-9]+([.][0-9]+)?")} AS rating, {_parse_number_sql(4)} AS timestamp,
        CASE WHEN user_id IS NULL THEN 'bad_user' WHEN movie_id IS NULL THEN 'bad_movie'
            WHEN rating IS NULL OR rating < 0.5 OR rating > 5 THEN 'bad_rating'
            ELSE 'ok' END AS status
    FROM split_lines WHERE starts_with(file_name, 'ratings_'))"""

INGEST_RATING_FILES = f"WITH {RATING_LINES_CTES} FROM rating_lines"

MERGE_RATING_FILES = f"""WITH {RATING_LINES_CTES},
offered AS (
    SELECT user_id, movie_id, rating, timestamp, false AS delivered FROM ratings WHERE {VALID_RATING_FILTER}
    UNION ALL
    SELECT user_id, movie_id, rating, timestamp, true FROM rating_lines WHERE status = 'ok')
SELECT user_id, movie_id, rating, timestamp,
    CASE WHEN bool_and(delivered) OVER (PARTITION BY user_id, movie_id) THEN 'inserted'
        WHEN delivered THEN 'updated' ELSE 'kept' END AS change
FROM offered
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY timestamp DESC NULLS LAST, delivered DESC, rating DESC) = 1"""

MERGE_MOVIE_FILES = f"""WITH {_FIELDS_CTES},
good AS (
    SELECT {_parse_number_sql(1)} AS movie_id, nullif(fields[2], '') AS title, nullif(fields[3], '') AS genres
    FROM split_lines
    WHERE starts_with(file_name, 'movies_') AND len(fields) = 3 AND movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_name DESC, line_no DESC) = 1)
SELECT *, if(movie_id IN (SELECT movie_id FROM movies), 'updated', 'inserted') AS change FROM good
UNION ALL
SELECT movie_id, title, genres, 'kept' FROM movies ANTI JOIN good USING (movie_id)"""


def _column_profile_sql(table: str, column: str) -> str:
    is_text = column in ("title", "genres")
    numeric_expr = (
        "NULL" if is_text else f"if(isfinite({column}::DOUBLE), {column}, NULL)"
    )
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        count(n) + count(t) AS filled, count(*) - count(n) - count(t) AS missing, avg(n) AS mean,
        stddev_samp(n) AS stddev, min(n) AS min_number, max(n) AS max_number,
        min(t) AS min_text, max(t) AS max_text
    FROM (SELECT {numeric_expr}::DOUBLE AS n, {column if is_text else "NULL"}::TEXT AS t FROM {table})"""


PROFILE_INPUTS = " UNION ALL ".join(
    [
        _column_profile_sql("ratings", name)
        for name in ("user_id", "movie_id", "rating", "timestamp")
    ]
    + [_column_profile_sql("movies", name) for name in ("movie_id", "title", "genres")]
)

RESOLVE_RATING_DUPLICATES = f"""
SELECT user_id, movie_id, count(*) AS copies, avg(rating) AS avg_rating,
    first(rating ORDER BY timestamp DESC NULLS LAST, rating DESC) AS last_rating,
    sum(rating) AS sum_rating
FROM ratings WHERE {VALID_RATING_FILTER} GROUP BY ALL"""

USER_HISTORIES = f"""WITH {RATED_CTE}
SELECT user_id, list(item_id ORDER BY item_id) AS movie_ids,
    list(rating ORDER BY item_id) AS movie_ratings, count(*) AS rated, avg(rating) AS mean_rating,
    sqrt(sum(rating * rating)) AS norm
FROM rated GROUP BY ALL"""

_MATRIX_CELLS = ", ".join(
    f"max(rating) FILTER (place = {n}) AS top{n}" for n in range(1, 11)
)

RATING_MATRIX_VIEW = f"""WITH {RATED_CTE}, {RATER_COUNTS_CTE},
places AS (
    SELECT item_id, row_number() OVER (ORDER BY raters DESC, item_id) AS place FROM rater_counts)
SELECT user_id, {_MATRIX_CELLS} FROM rated JOIN places USING (item_id) GROUP BY ALL"""


def _matrix_cells_sql(column: str) -> str:
    return f"""FROM (
        SELECT panel_id, row_no, generate_subscripts({column}, 1) - 1 AS col_no,
            unnest({column}) AS cell
        FROM matrix_rows) WHERE isfinite(cell) AND cell <> 0"""


PROPAGATE_MATRIX_SCORES = f"""
WITH weights AS ({_matrix_cells_sql("weight_row")}), rated AS ({_matrix_cells_sql("rating_row")}),
scores AS (
    SELECT w.panel_id, w.row_no, r.col_no::INT AS col_no, round(sum(w.cell * r.cell), 9) AS score
    FROM weights w JOIN rated r ON r.panel_id = w.panel_id AND r.row_no = w.col_no GROUP BY ALL)
SELECT *,
    row_number() OVER (PARTITION BY panel_id, row_no ORDER BY score DESC, col_no)::INT AS rank
FROM scores"""
