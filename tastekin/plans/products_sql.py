"""DuckDB reference queries for the action log jobs."""

from tastekin.plans.common_sql import (
    ACTION_WEIGHT,
    SIMILAR_ITEM_SCORES_CTE,
    best,
    nearest,
    pairs,
)


def _implicit_scores_cte(
    start_date: int = 20230101, end_date: int = 20230331, name: str = "rated"
) -> str:
    return f"""{name} AS (
        SELECT imei AS user_id, product_id AS item_id, count(*) AS actions,
            sum({ACTION_WEIGHT})::DOUBLE AS rating
        FROM action_log
        WHERE imei IS NOT NULL AND product_id IS NOT NULL AND date BETWEEN {start_date} AND {end_date}
        GROUP BY ALL)"""


IMPLICIT_SCORES = f"""WITH {_implicit_scores_cte()}
SELECT user_id AS imei, item_id AS product_id, actions, rating::BIGINT AS score FROM rated"""

BUILD_PRODUCT_SIMILARITY = f"""WITH {_implicit_scores_cte()}, {pairs("item")}
SELECT id AS product_id, other_id, cosine AS sim FROM pairs WHERE id < other_id"""

# Returns the entries of the exported JSON objects, as JSON text is not comparable across engines.
SIMILAR_PRODUCT_ENTRIES = f"""WITH {_implicit_scores_cte()}, {pairs("item")}, {nearest(50)}
SELECT id AS product_id, list(other_id ORDER BY rank) AS similar_ids,
    list(sim ORDER BY rank) AS sims
FROM near GROUP BY ALL"""

SIMILAR_DEVICES = f"""WITH {_implicit_scores_cte()}, {pairs("user")}, {nearest(10)}
SELECT id AS imei, other_id AS other_imei, rank, sim FROM near"""

RECOMMEND_PRODUCTS = f"""
WITH {_implicit_scores_cte()}, {pairs("item")}, {nearest(50, at_least=1e-9)}, {SIMILAR_ITEM_SCORES_CTE}, {best(10)}
SELECT user_id AS imei, item_id AS product_id, rank, score AS strength FROM best"""


def _recommendation_ctes(start_date: int, end_date: int, name: str) -> str:
    return f"""{_implicit_scores_cte(start_date, end_date, f"{name}_rated")},
    {pairs("item", f"{name}_rated", f"{name}_pairs")},
    {nearest(50, at_least=1e-9, source=f"{name}_pairs", name=name)}"""


SLIDE_PRODUCT_WINDOW = f"""
WITH {_recommendation_ctes(20230101, 20230131, "earlier")}, {_recommendation_ctes(20230108, 20230207, "later")}
SELECT id AS product_id, other_id, earlier.rank AS old_rank, later.rank AS new_rank
FROM earlier FULL JOIN later USING (id, other_id)
WHERE earlier.rank IS NULL OR later.rank IS NULL"""
