"""DuckDB reference query for score propagation, the graph job with a fixed iteration count."""

from tastekin.plans.common_sql import RATED_CTE, best, nearest, pairs


def _propagation_step_sql(previous_cte: str) -> str:
    return f"""SELECT user_id, item_id, sum(part) / 2 AS rating FROM (
        SELECT user_id, item_id, rating AS part FROM rated
        UNION ALL
        SELECT s.id, p.item_id, share * p.rating
        FROM shares s JOIN {previous_cte} p ON p.user_id = s.other_id) GROUP BY ALL"""


PROPAGATE_NEIGHBOUR_SCORES = f"""WITH {RATED_CTE}, {pairs("user")}, {nearest(10, at_least=0.6)},
shares AS (SELECT id, other_id, sim / sum(sim) OVER (PARTITION BY id) AS share FROM near),
once AS ({_propagation_step_sql("rated")}), twice AS ({_propagation_step_sql("once")}), thrice AS ({_propagation_step_sql("twice")}),
scores AS (
    SELECT user_id, item_id, rating AS score FROM thrice ANTI JOIN rated USING (user_id, item_id)
    WHERE round(rating, 9) > 0),
{best(10)}
SELECT user_id, item_id AS movie_id, rank, score FROM best"""
