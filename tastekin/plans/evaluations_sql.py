"""DuckDB reference queries for the evaluation jobs."""

from tastekin.plans.common_sql import (
    RATED_CTE,
    RATER_COUNTS_CTE,
    VALID_RATING_FILTER,
    best,
    nearest,
    offers,
    pairs,
)

_SPLIT_CTES = f"""split AS (
    SELECT user_id, movie_id AS item_id, avg(rating) AS rating,
        count(*) FILTER (timestamp >= 1688169600) > 0 AS is_late
    FROM ratings WHERE {VALID_RATING_FILTER} GROUP BY 1, 2),
rated AS (FROM split WHERE NOT is_late), late AS (FROM split WHERE is_late)"""

HOLDOUT_PREDICTION_ERROR = f"""WITH {_SPLIT_CTES}, {pairs("user")}, {nearest(20)},
sizes(k) AS (VALUES (5), (10), (20)),
misses AS (
    SELECT k, sum(sim * r.rating) / sum(sim) - late.rating AS miss
    FROM late JOIN near n ON n.id = late.user_id
        JOIN rated r ON r.user_id = n.other_id AND r.item_id = late.item_id
        JOIN sizes ON n.rank <= k
    GROUP BY k, late.user_id, late.item_id, late.rating)
SELECT k, (SELECT count(*) FROM late) AS held_out, count(miss) AS predicted,
    avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM sizes LEFT JOIN misses USING (k) GROUP BY k"""

HOLDOUT_RANKING_QUALITY = f"""
WITH {_SPLIT_CTES}, {RATER_COUNTS_CTE}, {pairs("user")}, {nearest(10, at_least=1e-9)}, {offers()},
favourites AS (FROM late SEMI JOIN rated USING (user_id) WHERE rating >= 4),
judged AS (SELECT DISTINCT user_id FROM favourites),
scores AS (
    SELECT user_id, item_id, sum(sim * rating) AS total, total / sum(sim) AS mean, count(*) AS n
    FROM offers JOIN judged USING (user_id) GROUP BY 1, 2),
supported AS (FROM scores WHERE n >= 2),
unseen AS (FROM (FROM judged, rater_counts) ANTI JOIN rated USING (user_id, item_id)),
{best(10, "total", "scores", "by_sum")}, {best(10, "mean", "supported", "by_mean")},
{best(10, "raters", "unseen", "by_raters")},
lists AS (
    SELECT 'weighted_sum' AS method, user_id, item_id FROM by_sum
    UNION ALL SELECT 'weighted_mean', user_id, item_id FROM by_mean
    UNION ALL SELECT 'popular', user_id, item_id FROM by_raters),
methods(method) AS (VALUES ('weighted_sum'), ('weighted_mean'), ('popular'))
SELECT method, (SELECT count(*) FROM judged) AS users, count(lists.item_id) AS recommended,
    count(rating) AS hits, hits / nullif((SELECT count(*) FROM favourites), 0) AS recall
FROM methods LEFT JOIN lists USING (method) LEFT JOIN favourites USING (user_id, item_id)
GROUP BY method"""

NEIGHBOUR_THRESHOLD_SWEEP = f"""WITH {RATED_CTE}, {pairs("user")},
thresholds AS (SELECT range::INT AS threshold_percent FROM range(10, 100, 10)),
partners AS (
    SELECT threshold_percent, id, count(*) AS n
    FROM pairs JOIN thresholds ON round(cosine, 9) >= threshold_percent / 100 GROUP BY ALL)
SELECT threshold_percent, (coalesce(sum(n), 0) // 2)::BIGINT AS pairs,
    (SELECT count(DISTINCT user_id) FROM rated) AS users, count(n) AS with_one,
    count(*) FILTER (n >= 2) AS with_two, count(*) FILTER (n >= 10) AS with_ten
FROM thresholds LEFT JOIN partners USING (threshold_percent) GROUP BY threshold_percent"""

SIMILARITY_MEASURE_AGREEMENT = f"""WITH {RATED_CTE}, {pairs("user")},
{nearest(10, "shared / sqrt(size * other_size)", name="by_cooccurrence")},
{nearest(10, "cosine", name="by_cosine")},
{nearest(10, "shared / (size + other_size - shared)", name="by_jaccard")},
{nearest(10, "pearson", name="by_pearson")},
links AS (
    SELECT 'cooccurrence' AS measure, id, other_id FROM by_cooccurrence
    UNION ALL SELECT 'cosine', id, other_id FROM by_cosine
    UNION ALL SELECT 'jaccard', id, other_id FROM by_jaccard
    UNION ALL SELECT 'pearson', id, other_id FROM by_pearson),
measures(name) AS (VALUES ('cooccurrence'), ('cosine'), ('jaccard'), ('pearson'))
SELECT a.name AS measure_a, b.name AS measure_b,
    (SELECT count(*) FROM links WHERE measure = a.name) AS links_a,
    (SELECT count(*) FROM links WHERE measure = b.name) AS links_b,
    (SELECT count(*) FROM links x JOIN links y USING (id, other_id)
        WHERE x.measure = a.name AND y.measure = b.name) AS common
FROM measures a JOIN measures b ON a.name < b.name"""
