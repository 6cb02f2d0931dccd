"""DuckDB reference queries for the final results of the action log streams."""

from tastekin.plans.common_sql import ACTION_WEIGHT, pairs

_LOG_CTE = "log AS (FROM action_log WHERE imei IS NOT NULL AND product_id IS NOT NULL)"

STREAM_IMPLICIT_SCORES = f"""WITH {_LOG_CTE}
SELECT imei, product_id, count(*) AS actions, sum({ACTION_WEIGHT})::BIGINT AS score,
    max(date) AS last_date
FROM log GROUP BY ALL"""

STREAM_DAILY_TOP_PRODUCTS = f"""WITH {_LOG_CTE},
days AS (
    SELECT date, product_id, sum({ACTION_WEIGHT})::BIGINT AS score, count(DISTINCT imei) AS devices
    FROM log
    WHERE date BETWEEN 10000000 AND 99999999 AND try_strptime(date::TEXT, '%Y%m%d') IS NOT NULL
    GROUP BY ALL)
SELECT date, product_id,
    row_number() OVER (PARTITION BY date ORDER BY score DESC, product_id)::INT AS rank,
    score, devices
FROM days QUALIFY rank <= 10"""

STREAM_PRODUCT_COOCCURRENCE = f"""WITH {_LOG_CTE},
rated AS (
    SELECT DISTINCT imei AS user_id, product_id AS item_id, 1 AS rating
    FROM log WHERE action IN ('download', 'apply', 'buy_success')),
{pairs("item")}
SELECT id AS product_id, other_id, shared, shared / sqrt(size * other_size) AS sim
FROM pairs WHERE id < other_id AND shared >= 2"""
