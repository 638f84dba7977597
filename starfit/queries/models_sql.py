"""DuckDB reference SQL for the queries in `models`."""

from starfit.queries.loading_sql import DEV_CTE, VALID_FEED_CTE


def with_groups_sql(relation: str) -> str:
    return f"""(SELECT r.*, coalesce(s.item_group, 99) AS item_group, coalesce(g.user_group, 99) AS user_group
        FROM {relation} r LEFT JOIN item_shelves s USING (item_id) LEFT JOIN user_segments g USING (user_id))"""


def build_effects_ctes(
    train: str = "train_ratings", holdout: str = "test_ratings", lams: str = "SELECT 3"
) -> str:
    """Build CTEs that fit all four effects for each penalty in `lams` and join them to the holdout as `scored`."""
    return f"""penalties AS (
    SELECT DISTINCT lam::DOUBLE AS lam, (SELECT avg(rating) FROM {train}) AS mu FROM ({lams}) AS given (lam)),
fitted AS NOT MATERIALIZED (SELECT * FROM {with_groups_sql(train)}, penalties),
item_effect AS (
    SELECT lam, item_id, count(*) AS n, sum(rating - mu) / (count(*) + lam) AS b_i FROM fitted GROUP BY lam, item_id),
after_item AS NOT MATERIALIZED (SELECT f.*, b_i FROM fitted f JOIN item_effect USING (lam, item_id)),
user_effect AS (
    SELECT lam, user_id, count(*) AS n, sum(rating - mu - b_i) / (count(*) + lam) AS b_u
    FROM after_item GROUP BY lam, user_id),
after_user AS NOT MATERIALIZED (
    SELECT f.*, b_u, rating - mu - b_i - b_u AS residual FROM after_item f JOIN user_effect USING (lam, user_id)),
taste_effect AS (
    SELECT lam, user_id, item_group, count(*) AS n, sum(residual) / (count(*) + lam) AS b_ui
    FROM after_user GROUP BY lam, user_id, item_group),
audience_effect AS (
    SELECT lam, item_id, user_group, count(*) AS n, sum(residual - b_ui) / (count(*) + lam) AS b_iu
    FROM after_user JOIN taste_effect USING (lam, user_id, item_group) GROUP BY lam, item_id, user_group),
scored AS (
    SELECT h.*, b_i, b_u, coalesce(b_ui, 0) AS b_ui, coalesce(b_iu, 0) AS b_iu, i.n AS item_n, u.n AS user_n,
           b_i IS NOT NULL AND b_u IS NOT NULL AS covered
    FROM (SELECT * FROM {with_groups_sql(holdout)}, penalties) h
    LEFT JOIN item_effect i USING (lam, item_id) LEFT JOIN user_effect u USING (lam, user_id)
    LEFT JOIN taste_effect USING (lam, user_id, item_group)
    LEFT JOIN audience_effect USING (lam, item_id, user_group))"""


_SCORED_TEST_PREFIX = (
    f"WITH {build_effects_ctes()} SELECT user_id, item_id, rating, ts,"
)

MEAN_BASELINE = f"""WITH {build_effects_ctes()}
SELECT (SELECT count(*) FROM train_ratings) AS n_train, (SELECT mu FROM penalties) AS mu, count(*) AS n_scored,
       sqrt(avg((rating - s.mu) ^ 2)) AS rmse
FROM scored s WHERE covered"""

ITEM_EFFECT = f"WITH {build_effects_ctes()} SELECT item_id, n, b_i FROM item_effect"
USER_EFFECT = f"WITH {build_effects_ctes()} SELECT user_id, n, b_u FROM user_effect"
USER_ITEM_GROUP_EFFECT = (
    f"WITH {build_effects_ctes()} SELECT user_id, item_group, n, b_ui FROM taste_effect"
)
ITEM_USER_GROUP_EFFECT = f"WITH {build_effects_ctes()} SELECT item_id, user_group, n, b_iu FROM audience_effect"

MEAN_PREDICTIONS = f"{_SCORED_TEST_PREFIX} mu AS pred FROM scored"
ITEM_PREDICTIONS = f"{_SCORED_TEST_PREFIX} mu + b_i AS pred FROM scored"
ITEM_USER_PREDICTIONS = f"{_SCORED_TEST_PREFIX} mu + b_i + b_u AS pred, rating - (mu + b_i + b_u) AS residual FROM scored"
ITEM_GROUP_PREDICTIONS = (
    f"{_SCORED_TEST_PREFIX} item_group, mu + b_i + b_u + b_ui AS pred FROM scored"
)
FULL_PREDICTIONS = f"{_SCORED_TEST_PREFIX} mu, b_i, b_u, b_ui, b_iu, mu + b_i + b_u + b_ui + b_iu AS pred FROM scored"

COLD_START_PREDICTIONS = f"""WITH {build_effects_ctes(holdout="rating_feed")}
SELECT arrival_no, user_id, item_id, mu + coalesce(b_i, 0) + coalesce(b_u, 0) AS pred,
       CASE WHEN covered THEN 'both' WHEN b_i IS NOT NULL THEN 'item' WHEN b_u IS NOT NULL THEN 'user'
            ELSE 'neither' END AS basis
FROM scored WHERE user_id IS NOT NULL AND item_id IS NOT NULL"""

VALIDATION_PREDICTIONS = f"""WITH {DEV_CTE}, {build_effects_ctes("dev", "validation_ratings")}
SELECT user_id, item_id, rating, ts, mu + b_i + b_u + b_ui + b_iu AS pred FROM scored"""

STORED_MODEL_ERRORS = f"""WITH {DEV_CTE}, {VALID_FEED_CTE},
datasets AS (
    SELECT 'validation' AS dataset, user_id, item_id, rating FROM validation_ratings
    UNION ALL SELECT 'feed', user_id, item_id, rating FROM usable),
{build_effects_ctes("dev", "datasets")}
SELECT dataset, count(rating) AS n_rows, count(*) FILTER (covered) AS n_scored,
       sqrt(avg((rating - mu - b_i - b_u - b_ui - b_iu) ^ 2)) AS rmse,
       sqrt(avg((rating - mu - b_i - b_u) ^ 2)) AS baseline_rmse
FROM (VALUES ('validation'), ('feed')) AS names (dataset) LEFT JOIN scored USING (dataset) GROUP BY dataset"""

RECOMMENDATIONS = f"""WITH {build_effects_ctes()},
unrated AS (
    SELECT * FROM (SELECT user_id, b_u, item_id, b_i, mu FROM user_effect, item_effect, penalties)
    ANTI JOIN train_ratings USING (user_id, item_id)),
predicted AS (
    SELECT user_id, item_id, mu + b_i + b_u + coalesce(b_ui, 0) + coalesce(b_iu, 0) AS pred
    FROM {with_groups_sql("unrated")}
    LEFT JOIN taste_effect USING (user_id, item_group) LEFT JOIN audience_effect USING (item_id, user_group))
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(pred, 9) DESC, item_id))::INT AS place,
       item_id, pred
FROM predicted QUALIFY place <= 10"""

LIST_QUALITY = f"""WITH counts AS (SELECT item_id, count(*) AS n FROM train_ratings GROUP BY ALL),
candidates AS (
    FROM (FROM (SELECT DISTINCT user_id FROM train_ratings), counts) ANTI JOIN train_ratings USING (user_id, item_id)),
liked AS (SELECT DISTINCT user_id, item_id, 1 AS hit FROM test_ratings NATURAL JOIN candidates WHERE rating >= 4),
lists AS (
    SELECT 'model' AS method, user_id, place, item_id FROM ({RECOMMENDATIONS})
    UNION ALL
    SELECT 'popular', user_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, item_id) AS place, item_id
    FROM candidates QUALIFY place <= 10),
judged AS (
    FROM lists NATURAL JOIN (SELECT user_id, count(*) AS n_liked FROM liked GROUP BY ALL) NATURAL LEFT JOIN liked),
users AS (
    SELECT method, user_id, n_liked, count(hit) AS hits, coalesce(sum(hit / log2(place + 1)), 0) AS gain
    FROM judged GROUP BY ALL)
SELECT method, count(user_id) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
       (SELECT count(DISTINCT item_id) FROM judged WHERE judged.method = methods.method) AS n_items,
       avg(hits / 10) AS mean_precision, avg(hits / n_liked) AS mean_recall,
       avg(gain / list_sum([1 / log2(n + 2) FOR n IN range(least(10, n_liked))])) AS mean_ndcg
FROM (VALUES ('model'), ('popular')) AS methods (method) LEFT JOIN users USING (method) GROUP BY method"""

REFRESHED_EFFECTS = f"""WITH {VALID_FEED_CTE},
together AS (SELECT user_id, item_id, rating FROM train_ratings UNION ALL SELECT user_id, item_id, rating FROM usable),
{build_effects_ctes("together")}
SELECT 'item' AS kind, item_id AS id, n, b_i AS effect FROM item_effect
UNION ALL SELECT 'user', user_id, n, b_u FROM user_effect"""
