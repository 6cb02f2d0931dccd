"""DuckDB reference queries for the jobs on the film and user stores."""

from tastekin.plans.common_sql import best, nearest, offers, pairs

_WATCHED_CTES = """users AS (FROM user_docs QUALIFY doc_no = max(doc_no) OVER (PARTITION BY id)),
entries AS (
    SELECT user_id, position, entry.id AS film_id, entry.score
    FROM (SELECT id AS user_id, generate_subscripts(collect_movie, 1) AS position,
        unnest(collect_movie) AS entry FROM users)
    WHERE entry.id IS NOT NULL),
watched AS (
    SELECT user_id, film_id, score AS rating, film_id IN (SELECT id FROM movie_docs) AS known
    FROM entries
    QUALIFY position = max(position) OVER (PARTITION BY user_id, film_id)
        AND score BETWEEN 1 AND 5)"""

_RECOMMENDATION_CTES = f"""{_WATCHED_CTES},
rated AS (SELECT user_id, film_id AS item_id, rating::DOUBLE AS rating FROM watched WHERE known),
{pairs("user")}, {nearest(5)}, {offers()},
means AS (SELECT user_id, avg(rating) AS mean FROM rated GROUP BY ALL),
scores AS (
    SELECT c.user_id, c.item_id,
        any_value(own.mean) + sum(sim * (coalesce(r.rating, 0) - theirs.mean)) / sum(sim) AS score
    FROM (SELECT DISTINCT user_id, item_id FROM offers) c
        JOIN near n ON n.id = c.user_id
        JOIN means own ON own.user_id = n.id
        JOIN means theirs ON theirs.user_id = n.other_id
        LEFT JOIN rated r ON r.user_id = n.other_id AND r.item_id = c.item_id
    GROUP BY 1, 2),
{best(5)},
lists AS (
    SELECT user_id, list(item_id ORDER BY rank) AS recommend_movie_id_list,
        round(arg_min(score, rank), 9) AS best_score
    FROM best GROUP BY ALL)"""

PRUNE_INACTIVE_USERS = """
SELECT doc_no, id, name, len(collect_movie)::INT AS watched FROM user_docs WHERE watched > 100"""

FLATTEN_WATCHED_LISTS = f"WITH {_WATCHED_CTES} FROM watched"

RECENT_MOVIE_DOCUMENTS = """
FROM (
    SELECT id, title,
        try_cast(regexp_extract(year, '^ *([0-9]{4}) *$', 1) AS INT) AS year,
        try_cast(regexp_extract(rate, '^ *([0-9]+([.][0-9]+)?) *$', 1) AS DOUBLE) AS rate,
        coalesce(directors, []) AS directors, coalesce(types, []) AS types
    FROM movie_docs QUALIFY doc_no = max(doc_no) OVER (PARTITION BY id))
WHERE year >= 2012"""

INDEX_DOCUMENT_IDS = """
SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY min(doc_no)) - 1 AS position,
    count(*) AS documents
FROM (SELECT 'user' AS kind, id, doc_no FROM user_docs
    UNION ALL SELECT 'movie', id, doc_no FROM movie_docs)
GROUP BY kind, id"""

UNKNOWN_LISTED_FILMS = f"""WITH {_WATCHED_CTES},
listed AS (
    SELECT user_id, film_id, 'collect' AS list_type FROM entries
    UNION ALL SELECT id, unnest(wish_movie), 'wish' FROM users
    UNION ALL SELECT id, unnest(do_movie), 'do' FROM users)
SELECT film_id, count(DISTINCT user_id) FILTER (list_type = 'collect') AS watched,
    count(DISTINCT user_id) FILTER (list_type = 'wish') AS wished,
    count(DISTINCT user_id) FILTER (list_type = 'do') AS watching,
    count(DISTINCT user_id) AS users
FROM listed ANTI JOIN movie_docs ON id = film_id WHERE film_id IS NOT NULL GROUP BY ALL"""

RECOMMEND_MEAN_CENTRED = f"WITH {_RECOMMENDATION_CTES} FROM lists"

WISH_LIST_HITS = f"""WITH {_RECOMMENDATION_CTES}
SELECT rank, count(*) AS recommended,
    count(*) FILTER (list_contains(wish_movie, item_id)) AS wished,
    count(*) FILTER (list_contains(do_movie, item_id)) AS watching,
    count(*) FILTER (list_contains(list_transform(collect_movie, lambda e: e.id), item_id))
        AS watched_unrated
FROM best JOIN users ON id = user_id GROUP BY ALL"""


def _response_sql(route: str, fields: str) -> str:
    return f"""SELECT request_id, doc_id,
        CASE WHEN coalesce(doc_id, '') = '' THEN 403 WHEN id IS NULL THEN 404 ELSE 200 END AS code,
        {fields}
    FROM (SELECT DISTINCT request_id, doc_id FROM api_requests WHERE route = '{route}')
        LEFT JOIN served ON id = doc_id AND doc_id <> ''"""


SERVE_MOVIE_INFO = f"""
WITH served AS (FROM movie_docs QUALIFY doc_no = min(doc_no) OVER (PARTITION BY id))
{_response_sql("movie_info", "title, year, rate, directors, types")}"""

SERVE_USER_INFO = f"""WITH {_RECOMMENDATION_CTES},
served AS (
    SELECT id, name, permanent_residence, coalesce(len(collect_movie), 0)::INT AS watched,
        recommend_movie_id_list
    FROM user_docs JOIN lists ON user_id = id
    QUALIFY doc_no = min(doc_no) OVER (PARTITION BY id))
{_response_sql("user_info", "name, permanent_residence, watched, recommend_movie_id_list")}"""

SERVE_ID_LISTS = """
WITH ids AS (
    SELECT 'user_id_list' AS route, id FROM user_docs
    UNION SELECT 'movie_id_list', id FROM movie_docs),
paged AS (
    SELECT *, (row_number() OVER (PARTITION BY route ORDER BY id) + 99) // 100 AS page FROM ids),
asked AS (SELECT route, count(DISTINCT request_id) AS requests FROM api_requests GROUP BY ALL)
SELECT route, page, list(id ORDER BY id) AS ids, requests
FROM paged JOIN asked USING (route) GROUP BY ALL"""
