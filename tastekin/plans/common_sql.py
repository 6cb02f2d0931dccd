"""Shared SQL fragments for the jobs' DuckDB reference queries.

These queries favour obvious correctness over performance: they generate all pairs and filter
afterwards. Each CTE fragment defines one or more named subqueries for a ``WITH`` clause.
"""

VALID_RATING_FILTER = (
    "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5"
)

RATED_CTE = f"""rated AS (
    SELECT user_id, movie_id AS item_id, avg(rating) AS rating
    FROM ratings WHERE {VALID_RATING_FILTER} GROUP BY ALL)"""

RATER_COUNTS_CTE = (
    "rater_counts AS (SELECT item_id, count(*) AS raters FROM rated GROUP BY ALL)"
)

ACTION_WEIGHT = """CASE
    WHEN action = 'click' THEN 1 WHEN action = 'download' THEN 2 WHEN action = 'apply' THEN 3
    WHEN action IN ('like', 'comment', 'share', 'community', 'favorate') THEN 4
    WHEN action = 'buy_success' THEN 5 WHEN action IN ('dis_like', 'dis_favorate') THEN -4
    ELSE 0 END"""


def round_half_up(expr: str, places: int) -> str:
    """Build SQL that rounds to nine decimal places, then to ``places`` in decimal arithmetic."""
    return f"round(round({expr}, 9)::DECIMAL(18, 9), {places})::DOUBLE"


def pairs(axis: str, ratings: str = "rated", name: str = "pairs") -> str:
    """Build CTEs with sums, cosine and correlation for overlapping pairs, in both directions."""
    id_col, join_key = (
        ("user_id", "item_id") if axis == "user" else ("item_id", "user_id")
    )
    return f"""{name}_totals AS (
        SELECT {id_col} AS id, count(*) AS size, sqrt(sum(rating * rating)) AS norm
        FROM {ratings} GROUP BY ALL),
    {name}_sums AS (
        SELECT x.{id_col} AS id, y.{id_col} AS other_id, count(*) AS shared,
            sum(x.rating) AS sum_x, sum(y.rating) AS sum_y, sum(x.rating * y.rating) AS sum_xy,
            sum(x.rating * x.rating) AS sum_xx, sum(y.rating * y.rating) AS sum_yy,
            sum(x.rating * y.rating) FILTER (y.rating > x.rating) AS uphill,
            CASE WHEN min(x.rating) < max(x.rating) AND min(y.rating) < max(y.rating)
                THEN corr(x.rating, y.rating) END AS pearson
        FROM {ratings} x JOIN {ratings} y ON x.{join_key} = y.{join_key} AND x.{id_col} <> y.{id_col}
        GROUP BY 1, 2),
    {name} AS (
        SELECT s.*, a.size, b.size AS other_size, a.norm, b.norm AS other_norm,
            coalesce(sum_xy / nullif(a.norm * b.norm, 0), 0) AS cosine
        FROM {name}_sums s JOIN {name}_totals a ON a.id = s.id
            JOIN {name}_totals b ON b.id = s.other_id)"""


def nearest(
    k: int,
    sim: str = "cosine",
    at_least: float = -2,
    source: str = "pairs",
    name: str = "near",
) -> str:
    """Build a CTE with the top ``k`` neighbours per id, ranked by non-null ``sim``."""
    return f"""{name} AS (
        SELECT id, other_id, shared, {sim} AS sim,
            row_number() OVER (PARTITION BY id ORDER BY round({sim}, 9) DESC, other_id)::INT AS rank
        FROM {source} WHERE round({sim}, 9) >= {at_least} QUALIFY rank <= {k})"""


def offers(
    neighbours: str = "near", ratings: str = "rated", name: str = "offers"
) -> str:
    """Build a CTE of candidates: neighbours' ratings of items the user has not rated."""
    return f"""{name} AS (
        SELECT n.id AS user_id, r.item_id, n.other_id AS neighbour_id, n.sim, n.rank AS closeness,
            r.rating
        FROM {neighbours} n JOIN {ratings} r ON r.user_id = n.other_id
        WHERE NOT EXISTS (
            FROM {ratings} own WHERE own.user_id = n.id AND own.item_id = r.item_id))"""


def best(
    n: int, score: str = "score", source: str = "scores", name: str = "best"
) -> str:
    """Build a CTE with the top ``n`` rows per user, ranked by ``score``."""
    return f"""{name} AS (
        SELECT *, row_number() OVER (
            PARTITION BY user_id ORDER BY round({score}, 9) DESC, item_id)::INT AS rank
        FROM {source} QUALIFY rank <= {n})"""


SIMILAR_ITEM_SCORES_CTE = """scores AS (
    SELECT r.user_id, n.other_id AS item_id, sum(n.sim * r.rating) AS score, count(*) AS support
    FROM rated r JOIN near n ON n.id = r.item_id
    WHERE r.rating > 0
        AND NOT EXISTS (FROM rated own WHERE own.user_id = r.user_id AND own.item_id = n.other_id)
    GROUP BY ALL)"""
