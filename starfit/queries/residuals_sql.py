"""DuckDB SQL equivalents of the queries in `residuals`."""

from starfit.queries.loading_sql import DEV_CTE
from starfit.queries.models_sql import build_effects_ctes, with_groups_sql

PENALTY_GRID = "SELECT quarters / 4 FROM range(41) AS steps (quarters)"

BEST_ITEM_PENALTY = f"""WITH {build_effects_ctes(lams=PENALTY_GRID)}
SELECT lam FROM scored WHERE covered GROUP BY lam ORDER BY round(avg((rating - mu - b_i) ^ 2), 12), lam LIMIT 1"""

_FIRST_RATING_CTES = f"""{DEV_CTE},
item_firsts AS (SELECT item_id, min(ts) AS item_first FROM dev GROUP BY item_id),
user_firsts AS (SELECT user_id, min(ts) AS user_first FROM dev GROUP BY user_id)"""


def _elapsed_days_sql(kind: str) -> str:
    return f"round_even((ts - {kind}_first) / 86400, 0)::BIGINT"


def _loess_sql(points_sql: str, targets_sql: str) -> str:
    """Build a LOESS query returning `(days, fit)`: cross join targets with `(x, y)` points, solve by Cramer's rule."""
    moments = ", ".join(
        f"sum(w * z ^ {j}) AS s{j}, sum(w * z ^ {j} * y) AS t{j}" for j in range(5)
    )
    return f"""WITH points (x, y) AS ({points_sql}),
    targets AS (
        SELECT days, greatest((SELECT min(x) FROM points), least((SELECT max(x) FROM points), days)) AS x0
        FROM ({targets_sql}) AS given (days)),
    widths AS (
        SELECT days, x0, list_sort(list(abs(x - x0)))[floor(0.75 * count(*))::BIGINT] AS h
        FROM targets, points GROUP BY days, x0),
    weighted AS (
        SELECT days, y, (x - x0) / h AS z, (1 - abs(z) ^ 3) ^ 3 AS w FROM widths, points WHERE abs(x - x0) < h),
    moments AS (SELECT days, {moments} FROM weighted GROUP BY days HAVING count(*) >= 3)
    SELECT days, (t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2))
               / (s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)) AS fit
    FROM targets LEFT JOIN moments USING (days)"""


def time_model_ctes(lam: str = "SELECT 3", holdout: str = "test_ratings") -> str:
    """Build CTEs for the `daily` residual series, its smoothed `curve`, and the scored holdout (`timed`)."""
    all_days_sql = f"SELECT unnest(range(max({_elapsed_days_sql('item')}) + 1)) FROM dev JOIN item_firsts USING (item_id)"
    return f"""{build_effects_ctes(holdout=holdout, lams=lam)}, {_FIRST_RATING_CTES},
daily AS (
    SELECT {_elapsed_days_sql("item")} AS days, count(*) AS n, avg(residual) AS avg_error
    FROM after_user JOIN item_firsts USING (item_id) WHERE ts IS NOT NULL GROUP BY 1),
curve AS ({_loess_sql("SELECT days, avg_error FROM daily", all_days_sql)}),
dated AS (SELECT *, {_elapsed_days_sql("item")} AS days FROM scored LEFT JOIN item_firsts USING (item_id)),
timed AS (
    SELECT d.*, mu + b_i + b_u + fit AS pred
    FROM dated d LEFT JOIN curve c ON c.days = CASE
        WHEN d.days IS NOT NULL THEN greatest(0, least(d.days, (SELECT max(days) FROM curve))) END)"""


def _residual_drift_sql(kind: str) -> str:
    return f"""SELECT {_elapsed_days_sql(kind)} AS days, count(*) AS n, avg(rating - mu - b_i) AS mean_residual
    FROM scored JOIN {kind}_firsts USING ({kind}_id) WHERE covered AND ts IS NOT NULL GROUP BY 1"""


def _trend_sql(series: str) -> str:
    smoothed_sql = _loess_sql(
        f"SELECT days, mean_residual FROM {series}", f"SELECT days FROM {series}"
    )
    return f"""SELECT '{series}' AS series, days, mean_residual, fit AS trend
    FROM {series} JOIN ({smoothed_sql}) USING (days)"""


def _support_bucket_sql(
    count_expr: str, low_label: str, middle_label: str, high_label: str
) -> str:
    return f"CASE WHEN {count_expr} < 20 THEN '{low_label}' WHEN {count_expr} < 100 THEN '{middle_label}' ELSE '{high_label}' END"


FIRST_RATING_TIMES = f"""WITH {_FIRST_RATING_CTES}
SELECT 'item' AS kind, item_id AS id, item_first AS first_ts FROM item_firsts
UNION ALL SELECT 'user', user_id, user_first FROM user_firsts"""

ELAPSED_DAYS = f"""WITH {_FIRST_RATING_CTES}
SELECT user_id, item_id, rating, ts,
       CASE WHEN ts < item_first THEN 0 ELSE {_elapsed_days_sql("item")} END AS item_days,
       CASE WHEN ts < user_first THEN 0 ELSE {_elapsed_days_sql("user")} END AS user_days
FROM validation_ratings LEFT JOIN item_firsts USING (item_id) LEFT JOIN user_firsts USING (user_id)"""

DAILY_RESIDUAL_SERIES = f"WITH {time_model_ctes()} SELECT * FROM daily"
TIME_EFFECT = f"WITH {time_model_ctes()} SELECT days, fit AS b_ti FROM curve"
TIME_PREDICTIONS = f"WITH {time_model_ctes()} SELECT user_id, item_id, rating, ts, days, pred FROM timed"

TIME_EFFECT_GAIN = f"""WITH holdouts AS (
    SELECT *, 'test' AS holdout FROM test_ratings UNION ALL SELECT *, 'validation' FROM validation_ratings),
{time_model_ctes(BEST_ITEM_PENALTY, "holdouts")}
SELECT holdout, lam, count(pred) AS n_scored,
       sqrt(avg((rating - mu - b_i - b_u) ^ 2) FILTER (pred IS NOT NULL)) AS rmse_without,
       sqrt(avg((rating - pred) ^ 2)) AS rmse_with
FROM timed GROUP BY holdout, lam"""

_TUNED_ITEM_MODEL = (
    f"{build_effects_ctes(lams=BEST_ITEM_PENALTY)}, {_FIRST_RATING_CTES}"
)

RESIDUALS_BY_ITEM_AGE = f"WITH {_TUNED_ITEM_MODEL} {_residual_drift_sql('item')}"
RESIDUALS_BY_USER_TENURE = f"WITH {_TUNED_ITEM_MODEL} {_residual_drift_sql('user')}"

RESIDUAL_TRENDS = f"""WITH {_TUNED_ITEM_MODEL}, item_age AS ({_residual_drift_sql("item")}), user_tenure AS ({_residual_drift_sql("user")})
{_trend_sql("item_age")} UNION ALL {_trend_sql("user_tenure")}"""

RESIDUALS_BY_GENRE = f"""WITH {time_model_ctes(BEST_ITEM_PENALTY)}
SELECT genres, count(*) AS n, avg(rating - pred) AS mean_residual,
       {_support_bucket_sql("count(*)", "less than 20 reviews", "less than 100 reviews", "100+ reviews")} AS num_reviews
FROM timed WHERE covered GROUP BY genres"""

GENRE_EFFECT = f"""WITH {build_effects_ctes()},
genre_effect AS (SELECT genres, count(*) AS n_train, sum(residual) / (count(*) + 3) AS b_g FROM after_user GROUP BY 1),
errors AS (SELECT genres, rating - mu - b_i - b_u AS error FROM scored WHERE covered)
SELECT g.genres, n_train, b_g, count(error) AS n_test, sqrt(avg(error ^ 2)) AS rmse_without,
       sqrt(avg((error - b_g) ^ 2)) AS rmse_with
FROM genre_effect g LEFT JOIN errors e ON g.genres IS NOT DISTINCT FROM e.genres GROUP BY ALL"""

ERROR_CUBE = f"""WITH {DEV_CTE}, {build_effects_ctes("dev", "validation_ratings")},
errors AS (
    SELECT item_group, user_group, rating - mu - b_i - b_u AS baseline_error, baseline_error - b_ui - b_iu AS error,
           CASE WHEN ts BETWEEN -62135596800 AND 253402300799 THEN year(make_timestamp(ts * 1000000))::INT END AS year
    FROM scored)
SELECT totalled::INT AS totalled, if(totalled & 4, NULL, item_group) AS item_group,
       if(totalled & 2, NULL, user_group) AS user_group, if(totalled & 1, NULL, year) AS year, count(*) AS n_rows,
       count(error) AS n_scored, avg(error) AS mean_residual, sqrt(avg(error ^ 2)) AS rmse,
       sqrt(avg(baseline_error ^ 2)) AS baseline_rmse
FROM errors, range(8) AS subsets (totalled) GROUP BY ALL"""

ERROR_BY_SUPPORT = f"""WITH {build_effects_ctes(lams="VALUES (0), (3)")}
SELECT {_support_bucket_sql("user_n", "low", "middle", "high")} AS user_bucket,
       {_support_bucket_sql("item_n", "low", "middle", "high")} AS item_bucket,
       count(*) FILTER (lam = 0) AS n,
       sqrt(avg((rating - mu - b_i - b_u) ^ 2) FILTER (lam = 0)) AS rmse_plain,
       sqrt(avg((rating - mu - b_i - b_u) ^ 2) FILTER (lam = 3)) AS rmse_shrunk
FROM scored WHERE covered GROUP BY 1, 2"""

USER_DRIFT = f"""WITH {build_effects_ctes()},
centres AS (SELECT user_id, count(*) AS n_train, avg(ts) AS mean_ts FROM train_ratings WHERE ts NOTNULL GROUP BY ALL),
trends AS (
    SELECT user_id, n_train, mean_ts, sum(x * residual) / (sum(x * x) + 3) AS slope
    FROM (SELECT *, (ts - mean_ts) / 31557600 AS x FROM after_user JOIN centres USING (user_id)) GROUP BY ALL),
errors AS (SELECT user_id, ts, rating - mu - b_i - b_u AS error FROM scored WHERE covered AND ts NOTNULL)
SELECT user_id, n_train, mean_ts, slope, count(error) AS n_test, sqrt(avg(error ^ 2)) AS rmse_without,
       sqrt(avg((error - slope * (ts - mean_ts) / 31557600) ^ 2)) AS rmse_with
FROM trends LEFT JOIN errors USING (user_id) GROUP BY ALL"""

YEARLY_BACKTEST = f"""WITH pool AS (FROM train_ratings UNION ALL FROM test_ratings UNION ALL FROM validation_ratings),
dated AS (
    SELECT *, year(make_timestamp(ts * 1000000))::INT AS year FROM {with_groups_sql("pool")}
    WHERE ts BETWEEN -62135596800 AND 253402300799),
earlier AS (
    SELECT d.* REPLACE (y.year AS year) FROM dated d JOIN (SELECT DISTINCT year FROM dated) y ON d.year < y.year),
means AS (SELECT year, count(*) AS n_fitted, avg(rating) AS mu FROM earlier GROUP BY ALL),
items AS (SELECT year, item_id, sum(rating - mu) / (count(*) + 3) AS b_i FROM earlier NATURAL JOIN means GROUP BY ALL),
after_item AS (SELECT *, rating - mu - b_i AS error FROM earlier NATURAL JOIN means NATURAL JOIN items),
users AS (SELECT year, user_id, sum(error) / (count(*) + 3) AS b_u FROM after_item GROUP BY ALL),
tastes AS (
    SELECT year, user_id, item_group, sum(error - b_u) / (count(*) + 3) AS b_ui
    FROM after_item NATURAL JOIN users GROUP BY ALL),
audiences AS (
    SELECT year, item_id, user_group, sum(error - b_u - b_ui) / (count(*) + 3) AS b_iu
    FROM after_item NATURAL JOIN users NATURAL JOIN tastes GROUP BY ALL)
SELECT year, n_fitted, count(*) AS n_rows, count(b_i + b_u) AS n_scored,
       sqrt(avg((rating - mu) ^ 2) FILTER (b_i + b_u NOTNULL)) AS mu_rmse,
       sqrt(avg((rating - mu - b_i - b_u) ^ 2)) AS baseline_rmse,
       sqrt(avg((rating - mu - b_i - b_u - coalesce(b_ui, 0) - coalesce(b_iu, 0)) ^ 2)) AS final_rmse
FROM dated NATURAL JOIN means NATURAL LEFT JOIN items NATURAL LEFT JOIN users NATURAL LEFT JOIN tastes
NATURAL LEFT JOIN audiences GROUP BY ALL"""

_SLICE_COLUMNS = "item_group, user_group, year, item_support, user_support"

ERROR_HOTSPOTS = f"""WITH {DEV_CTE}, {build_effects_ctes("dev", "validation_ratings")},
errors AS (
    SELECT item_group, user_group, (rating - mu - b_i - b_u - b_ui - b_iu) ^ 2 AS square,
           IF(ts BETWEEN -62135596800 AND 253402300799, year(make_timestamp(ts * 1000000))::INT, NULL) AS year,
           IF(item_n < 20, 'low', IF(item_n < 100, 'middle', 'high')) AS item_support,
           IF(user_n < 20, 'low', IF(user_n < 100, 'middle', 'high')) AS user_support
    FROM scored WHERE covered),
slices AS (
    SELECT grouping({_SLICE_COLUMNS})::INT AS totalled, {_SLICE_COLUMNS}, count(*) AS n, avg(square) AS mse,
           var_samp(square) AS spread
    FROM errors GROUP BY CUBE ({_SLICE_COLUMNS}) HAVING bit_count(totalled) >= 3),
compared AS (
    SELECT s.*, IF(s.n < p.n AND p.spread > 1e-9, (s.mse - p.mse) / sqrt(p.spread * (1 / s.n - 1 / p.n)), NULL) AS score
    FROM slices s JOIN slices p ON p.totalled > s.totalled AND bit_count(xor(p.totalled, s.totalled)) = 1
    AND (p.totalled & 16 > 0 OR p.item_group = s.item_group) AND (p.totalled & 8 > 0 OR p.user_group = s.user_group)
    AND (p.totalled & 4 > 0 OR p.year IS NOT DISTINCT FROM s.year)
    AND (p.totalled & 2 > 0 OR p.item_support = s.item_support)
    AND (p.totalled & 1 > 0 OR p.user_support = s.user_support))
SELECT totalled, {_SLICE_COLUMNS}, n AS n_scored, sqrt(mse) AS rmse, IF(count(score) = count(*), min(score), NULL) AS z,
       coalesce(n >= 30 AND z > (SELECT sqrt(2 * ln(count(*) / 0.05)) FROM slices), false) AS is_hotspot
FROM compared GROUP BY totalled, {_SLICE_COLUMNS}, n, mse"""
