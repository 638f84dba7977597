"""DuckDB SQL equivalents of the queries in `streams`, computed over the entire feed as a single batch."""

from starfit.queries.loading_sql import DEV_CTE, VALID_FEED_CTE
from starfit.queries.models_sql import build_effects_ctes

LATEST_RATINGS = f"""WITH {VALID_FEED_CTE}
SELECT *, count(*) OVER (PARTITION BY user_id, item_id) AS n_versions
FROM (SELECT DISTINCT user_id, item_id, rating, ts FROM usable)
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1"""

CORRECTED_FIRST_RATING_TIMES = f"""WITH {DEV_CTE}, {VALID_FEED_CTE},
dated AS (
    SELECT user_id, item_id, ts, false AS from_feed FROM dev UNION ALL SELECT user_id, item_id, ts, true FROM usable),
sides AS (
    SELECT 'item' AS kind, item_id AS id, ts, from_feed FROM dated
    UNION ALL SELECT 'user', user_id, ts, from_feed FROM dated)
SELECT kind, id, ts AS first_ts, from_feed FROM sides WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY ts, from_feed) = 1"""

CURRENT_ITEM_EFFECTS = f"""WITH {VALID_FEED_CTE},
together AS (
    SELECT item_id, rating, false AS is_new FROM train_ratings UNION ALL SELECT item_id, rating, true FROM usable)
SELECT item_id, count(*) AS n, count(*) FILTER (is_new) AS n_new,
       sum(rating - (SELECT avg(rating) FROM train_ratings)) / (count(*) + 3) AS b_i
FROM together GROUP BY item_id"""

NEW_USER_EFFECTS = f"""WITH {VALID_FEED_CTE}, {build_effects_ctes(holdout="usable")}
SELECT user_id, count(*) AS n, sum(rating - mu - b_i) / (count(*) + 3) AS b_u
FROM scored s WHERE s.b_i IS NOT NULL AND s.b_u IS NULL GROUP BY user_id"""

DAILY_ERROR = f"""WITH {VALID_FEED_CTE}, {build_effects_ctes(holdout="usable")}
SELECT floor(ts / 86400)::BIGINT AS epoch_day, count(*) AS n_rows, count(*) FILTER (covered) AS n_scored,
       sqrt(avg((rating - mu - b_i - b_u) ^ 2)) AS rmse
FROM scored WHERE ts IS NOT NULL GROUP BY 1"""

FEED_PREDICTIONS = f"""WITH {build_effects_ctes(holdout="rating_feed")}
SELECT arrival_no, user_id, item_id, mu + b_i + b_u + b_ui + b_iu AS pred FROM scored"""

ITEM_TRENDS = f"""WITH {VALID_FEED_CTE}
SELECT ((ts::HUGEINT - (ts % 86400 + 86400) % 86400) // 86400 - back)::BIGINT AS start_day, item_id, count(*) AS n,
       avg(rating) AS mean_rating
FROM usable, range(7) AS days (back) WHERE ts NOTNULL GROUP BY ALL"""

RATING_REVISIONS = f"""WITH {VALID_FEED_CTE}
SELECT DISTINCT user_id, item_id, a.ts, a.rating, b.ts AS revised_ts, b.rating AS revised_rating,
       b.rating - a.rating AS rating_change
FROM usable a JOIN usable b USING (user_id, item_id)
WHERE b.ts::HUGEINT - a.ts BETWEEN 1 AND 604800 AND a.rating != b.rating OR a.ts = b.ts AND a.rating < b.rating"""

FEED_SESSIONS = f"""WITH {VALID_FEED_CTE},
marked AS (
    SELECT *, ts::HUGEINT - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800 AS opens
    FROM usable WHERE ts NOTNULL),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n, avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, session"""
