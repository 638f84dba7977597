"""DuckDB SQL equivalents of the queries in `tastes` that do not depend on clustering."""

from starfit.queries.models_sql import build_effects_ctes, with_groups_sql


def _popularity_rank_sql(key: str) -> str:
    return f"""(SELECT {key}, min(title) AS title, count(*) AS n, rank() OVER (ORDER BY count(*) DESC) AS place
        FROM train_ratings GROUP BY {key})"""


def _core_ratings_sql(member: str, axis: str, top_n: int, min_rows: int = 10) -> str:
    return f"""SELECT {member}, {axis}, rating FROM train_ratings
    WHERE {axis} IN (SELECT {axis} FROM {_popularity_rank_sql(axis)} WHERE place <= {top_n})
    QUALIFY count(*) OVER (PARTITION BY {member}) >= {min_rows}"""


def _matrix_ctes(member: str, axis: str, top_n: int) -> str:
    """Build CTEs for a core's matrix `cells`, their `centered` values, and the `dense` matrix containing both."""
    return f"""cells AS (
    SELECT {member}, {axis}, avg(rating) AS rating FROM ({_core_ratings_sql(member, axis, top_n)}) GROUP BY ALL),
by_column AS (SELECT *, rating - avg(rating) OVER (PARTITION BY {axis}) AS v FROM cells),
centered AS (SELECT {member}, {axis}, rating, v - avg(v) OVER (PARTITION BY {member}) AS value FROM by_column),
dense AS (
    SELECT {member}, {axis}, rating, coalesce(value, 0) AS value
    FROM (SELECT * FROM (SELECT DISTINCT {member} FROM cells), (SELECT DISTINCT {axis} FROM cells))
    LEFT JOIN centered USING ({member}, {axis}))"""


def _coverage_sql(kind: str, member: str, core: str) -> str:
    return f"""SELECT '{kind}' AS kind, (SELECT count(DISTINCT {member}) FROM train_ratings) AS n_before,
        count(DISTINCT {member}) AS n_after, 'Number of {kind} after filtering: ' || n_after AS label FROM ({core})"""


_ITEM_MATRIX = _matrix_ctes("item_id", "user_id", 1000)
_USER_MATRIX = _matrix_ctes("user_id", "item_id", 500)

TOP_USERS = f"SELECT user_id, n, place FROM {_popularity_rank_sql('user_id')} WHERE place <= 1000"
TOP_ITEMS = f"SELECT * FROM {_popularity_rank_sql('item_id')} WHERE place <= 500"

ITEM_CORE_RATINGS = _core_ratings_sql("item_id", "user_id", 1000)
USER_CORE_RATINGS = _core_ratings_sql("user_id", "item_id", 500)

CORE_COVERAGE = f"""{_coverage_sql("movies", "item_id", ITEM_CORE_RATINGS)}
UNION ALL {_coverage_sql("users", "user_id", USER_CORE_RATINGS)}"""

CORE_SIZES = " UNION ALL ".join(
    f"""SELECT {top_n} AS top_n, {min_rows} AS min_rows, count(*) AS n_rows, count(DISTINCT item_id) AS n_items,
        count(DISTINCT user_id) AS n_users, count(DISTINCT (user_id, item_id)) AS n_cells
    FROM ({_core_ratings_sql("item_id", "user_id", top_n, min_rows)})"""
    for top_n in (500, 1000)
    for min_rows in (10, 20)
)

MUTUAL_CORE = """WITH RECURSIVE peeled AS (
    SELECT 0 AS iteration, user_id, item_id, true AS shrank FROM train_ratings
    UNION ALL
    SELECT iteration + 1, user_id, item_id, any_dropped FROM (
        SELECT *, bool_or(NOT kept) OVER () AS any_dropped FROM (
            SELECT *, count(*) OVER (PARTITION BY user_id) >= 10 AND count(*) OVER (PARTITION BY item_id) >= 10 AS kept
            FROM peeled WHERE shrank))
    WHERE kept)
SELECT 'user' AS kind, user_id AS id, count(*) AS n FROM peeled WHERE NOT shrank GROUP BY user_id
UNION ALL SELECT 'item', item_id, count(*) FROM peeled WHERE NOT shrank GROUP BY item_id"""

WIDE_RATING_MATRIX = f"""WITH {_ITEM_MATRIX}
SELECT item_id, count(rating) AS n_filled, list(rating ORDER BY user_id) AS ratings FROM dense GROUP BY item_id"""

CENTERED_ITEM_CELLS = (
    f"WITH {_ITEM_MATRIX} SELECT item_id, user_id, value FROM centered"
)

USER_FEATURE_VECTORS = f"""WITH {_USER_MATRIX}
SELECT user_id, count(rating) AS n_filled, list(value ORDER BY item_id) AS features FROM dense GROUP BY user_id"""

GROUP_COHESION = f"""WITH {_USER_MATRIX},
grouped AS (SELECT d.*, coalesce(user_group, 99) AS user_group FROM dense d LEFT JOIN user_segments USING (user_id)),
centres AS (
    SELECT *, avg(value) OVER (PARTITION BY user_group, item_id) AS centre,
           avg(value) OVER (PARTITION BY item_id) AS overall
    FROM grouped)
SELECT user_group, count(DISTINCT user_id) AS n_users, sum((value - centre) ^ 2) AS within_ss,
       sum((centre - overall) ^ 2) AS between_ss
FROM centres GROUP BY user_group"""

GROUPED_RATINGS = f"SELECT user_id, item_id, rating, ts, item_group, user_group FROM {with_groups_sql('train_ratings')}"

GROUP_PREVIEW = """SELECT item_group, (row_number() OVER (PARTITION BY item_group ORDER BY item_id))::INT AS place,
       item_id, title, count(*) OVER (PARTITION BY item_group) AS group_size
FROM (SELECT item_id, min(title) AS title FROM train_ratings GROUP BY item_id) JOIN item_shelves USING (item_id)
WHERE item_group IS NOT NULL QUALIFY place <= 10"""

GROUP_AFFINITY = f"""WITH {build_effects_ctes()}
SELECT user_group, item_group, count(*) AS n, count(DISTINCT user_id) AS n_users, avg(residual) AS mean_residual
FROM after_user GROUP BY user_group, item_group"""

_COSINES = """pairs AS (SELECT user_id, item_id, avg(rating) AS value FROM train_ratings GROUP BY ALL),
by_user AS (SELECT * REPLACE (value - avg(value) OVER (PARTITION BY user_id) AS value) FROM pairs),
centred AS (SELECT * REPLACE (value - avg(value) OVER (PARTITION BY item_id) AS value) FROM by_user),
cells AS (SELECT *, sqrt(sum(value * value) OVER (PARTITION BY item_id)) AS norm FROM centred QUALIFY norm >= 1e-9),
cosines AS (
    SELECT a.item_id, b.item_id AS similar_item_id, count(*) AS n_common,
           sum(a.value * b.value / a.norm / b.norm) AS similarity
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.item_id != b.item_id GROUP BY ALL)"""

SIMILAR_ITEMS = f"""WITH {_COSINES}
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, similar_item_id))::INT AS place,
       similar_item_id, n_common, similarity
FROM cosines WHERE n_common >= 10 AND similarity > 1e-9 QUALIFY place <= 10"""

NEIGHBOUR_PREDICTIONS = f"""WITH {build_effects_ctes()}, {_COSINES},
rated AS (SELECT user_id, item_id AS similar_item_id, avg(residual) AS residual FROM after_user GROUP BY ALL),
near AS (
    SELECT user_id, item_id, count(*) AS n, sum(similarity * residual) / sum(similarity) * n / (n + 3) AS term
    FROM (SELECT DISTINCT user_id, item_id FROM test_ratings) NATURAL JOIN rated NATURAL JOIN cosines
    WHERE n_common >= 10 AND similarity > 1e-9 GROUP BY user_id, item_id)
SELECT user_id, item_id, rating, ts, coalesce(n, 0) AS n_neighbours, coalesce(term, 0) AS b_near,
       mu + b_i + b_u + b_near AS pred
FROM scored LEFT JOIN near USING (user_id, item_id)"""
