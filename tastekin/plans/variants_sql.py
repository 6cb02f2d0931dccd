"""DuckDB queries for the alternative movie recommenders and predictors."""

from tastekin.plans.common_sql import (
    RATED_CTE,
    RATER_COUNTS_CTE,
    SIMILAR_ITEM_SCORES_CTE,
    best,
    round_half_up,
    nearest,
    offers,
    pairs,
)

_USER_PAIRS_CTES = f"{RATED_CTE}, {pairs('user')}"

_WEIGHTED_SUM_CTES = f"""{offers()},
scores AS (
    SELECT user_id, item_id, count(*) AS support, sum(sim * rating) AS score
    FROM offers GROUP BY ALL)"""

RECOMMEND_DIRECTED_COSINE = f"""
WITH {_USER_PAIRS_CTES}, {nearest(10, "uphill / (norm * other_norm)")}, {_WEIGHTED_SUM_CTES}, {best(10)}
SELECT user_id, item_id AS movie_id, rank, score FROM best"""

SCORE_WEIGHTED_SUM = f"""WITH {_USER_PAIRS_CTES}, {nearest(10)}, {_WEIGHTED_SUM_CTES}
SELECT user_id, item_id AS movie_id, support, score FROM scores"""

NEIGHBOUR_FAVOURITES = f"""WITH {_USER_PAIRS_CTES}, {nearest(10)}, {offers()}
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id, neighbour_id)::INT
        AS rank,
    item_id AS movie_id, neighbour_id, rating
FROM offers QUALIFY rank <= 5"""

RECOMMEND_ITEM_BASED = f"""
WITH {RATED_CTE}, {pairs("item")}, {nearest(50)}, {SIMILAR_ITEM_SCORES_CTE}, {best(10)}
SELECT user_id, item_id AS movie_id, rank, score, support FROM best"""

RECOMMEND_NEAREST_NEIGHBOURS = f"""WITH {_USER_PAIRS_CTES}, {nearest(2, "pearson")}, {offers()},
closest AS (FROM offers QUALIFY closeness = min(closeness) OVER (PARTITION BY user_id, item_id))
SELECT user_id, item_id AS movie_id,
    row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id)::INT AS rank,
    rating, neighbour_id
FROM closest"""

_PREDICTION_CTES = f"""{_USER_PAIRS_CTES}, {RATER_COUNTS_CTE},
predictions AS (
    SELECT p.id AS user_id, r.item_id, count(*) AS support,
        {round_half_up("sum(pearson * rating) / sum(pearson)", 2)} AS predicted
    FROM pairs p JOIN rated r ON r.user_id = p.other_id WHERE round(pearson, 9) > 0 GROUP BY ALL),
marked AS (
    SELECT predictions.*, raters > 10 AS popular, rating IS NULL AS unseen
    FROM predictions JOIN rater_counts USING (item_id) LEFT JOIN rated USING (user_id, item_id))"""

RECOMMEND_PEARSON = f"""
WITH {_PREDICTION_CTES}, scores AS (FROM marked WHERE popular AND unseen), {best(20, "predicted")}
SELECT user_id, item_id AS movie_id, rank, predicted AS score, support FROM best"""

PREDICT_REQUESTED_PEARSON = f"""WITH {_PREDICTION_CTES},
wanted AS (
    SELECT DISTINCT user_id, movie_id AS item_id FROM api_requests
    WHERE route = 'predict' AND user_id IS NOT NULL AND movie_id IS NOT NULL)
SELECT user_id, item_id AS movie_id, coalesce(support, 0) AS support, predicted
FROM wanted LEFT JOIN predictions USING (user_id, item_id)"""

PREDICT_ALL_MOVIES = f"""WITH {_PREDICTION_CTES}
SELECT user_id, item_id AS movie_id, predicted, popular, unseen FROM marked
WHERE user_id IN (SELECT user_id FROM api_requests WHERE route = 'recommend')"""
