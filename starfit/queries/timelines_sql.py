"""DuckDB SQL equivalents of the queries in `timelines`."""

from starfit.queries.loading_sql import DEV_CTE
from starfit.queries.models_sql import build_effects_ctes

TRAILING_ITEM_MEANS = """SELECT user_id, item_id, rating, ts, count(ts) OVER recent AS n_recent,
       avg(rating) FILTER (ts NOTNULL) OVER recent AS recent_mean
FROM train_ratings
WINDOW recent AS (PARTITION BY item_id ORDER BY ts RANGE BETWEEN 2592000 PRECEDING AND 1 PRECEDING)"""

RATING_SESSIONS = f"""WITH {build_effects_ctes()},
times AS (SELECT DISTINCT user_id, ts FROM train_ratings WHERE ts NOTNULL),
starts AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts) AS session_no FROM times t
    WHERE NOT EXISTS (FROM times e WHERE e.user_id = t.user_id AND t.ts - e.ts BETWEEN 1 AND 1800))
SELECT r.user_id, session_no, min(r.ts) AS first_ts, max(r.ts) AS last_ts, count(*) AS n,
       count(DISTINCT item_id) AS n_items, avg(residual) AS mean_residual
FROM (FROM after_user WHERE ts NOTNULL) r ASOF JOIN starts s ON r.user_id = s.user_id AND r.ts >= s.ts GROUP BY ALL"""

RELEASE_PEERS = f"""WITH {DEV_CTE},
items AS (
    SELECT item_id, min(ts) AS first_ts, count(*) AS n, avg(rating) AS mean_rating
    FROM dev GROUP BY ALL HAVING first_ts NOTNULL)
SELECT i.item_id, i.first_ts, i.n, i.mean_rating, count(p.n) AS n_peers, avg(p.mean_rating) AS peer_mean,
       1 + count(*) FILTER (p.n > i.n) AS place
FROM items i LEFT JOIN items p
ON p.first_ts BETWEEN i.first_ts - 2592000 AND i.first_ts + 2592000 AND p.item_id != i.item_id GROUP BY ALL"""

RATING_BURSTS = f"""WITH {DEV_CTE},
counted AS (
    SELECT item_id, ts, count(*) OVER (in_order RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW) AS n_recent,
           count(*) OVER (in_order RANGE BETWEEN 2678399 PRECEDING AND 86400 PRECEDING) AS n_earlier
    FROM (SELECT item_id, ts::HUGEINT AS ts FROM dev WHERE ts NOTNULL)
    WINDOW in_order AS (PARTITION BY item_id ORDER BY ts)),
surges AS (
    SELECT item_id, ts, ts - lag(ts) OVER (PARTITION BY item_id ORDER BY ts) >= 86400 AS opens
    FROM counted WHERE n_recent >= 5 AND 30 * n_recent >= 4 * n_earlier),
runs AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY item_id ORDER BY ts) AS run FROM surges),
bursts AS (SELECT item_id, min(ts) - 86399 AS opening, max(ts) AS closing FROM runs GROUP BY item_id, run)
SELECT item_id, min(ts) FILTER (inside) AS first_ts, max(ts) FILTER (inside) AS last_ts, count(*) FILTER (inside) AS n,
       count(DISTINCT user_id) FILTER (inside) AS n_users, avg(rating) FILTER (inside) AS mean_rating,
       avg(rating) FILTER (inside IS NOT TRUE) AS usual_mean
FROM (SELECT *, ts BETWEEN opening AND closing AS inside FROM bursts JOIN dev USING (item_id))
GROUP BY item_id, opening"""
