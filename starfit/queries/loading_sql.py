"""DuckDB SQL reference implementations of the queries in `loading`."""

DEV_CTE = "dev AS (SELECT * FROM train_ratings UNION ALL SELECT * FROM test_ratings)"

ALL_RATINGS_CTE = """pool AS (
    SELECT *, 'train' AS split FROM train_ratings
    UNION ALL SELECT *, 'test' FROM test_ratings
    UNION ALL SELECT *, 'validation' FROM validation_ratings)"""

VALID_FEED_CTE = """usable AS (
    SELECT * FROM rating_feed WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 0.5 AND 5)"""

_VALIDATED_LINES_CTE = r"""fields AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(line, '::')] AS f FROM rating_lines),
judged AS (
    SELECT *, CASE
        WHEN trim(line, ' ') = '' THEN 'blank'
        WHEN len(f) <> 4 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'user_id'
        WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'item_id'
        WHEN NOT regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN 'rating'
        WHEN NOT coalesce(try_cast(f[3] AS DOUBLE) BETWEEN 0.5 AND 5, false) THEN 'rating'
        WHEN NOT regexp_full_match(f[4], '[0-9]{0,18}') THEN 'ts' END AS reason
    FROM fields)"""

VALID_RATINGS_CTE = f"""{_VALIDATED_LINES_CTE},
good_ratings AS (
    SELECT try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS item_id,
           try_cast(f[3] AS DOUBLE) AS rating, try_cast(f[4] AS BIGINT) AS ts
    FROM judged WHERE reason IS NULL)"""

_CATALOG_CTE = """listings AS (
    SELECT line_no, try_cast(trim(f[1], ' ') AS BIGINT) AS item_id, coalesce(f[2], '') AS title,
           coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT line_no, string_split(line, '::') AS f FROM movie_lines)
    WHERE regexp_full_match(trim(f[1], ' '), '[0-9]{1,18}')),
items AS (
    SELECT item_id, arg_min(title, line_no) AS title, arg_min(genres, line_no) AS genres, count(*) AS n_lines
    FROM listings GROUP BY item_id)"""

TYPED_CATALOG = f"WITH {_CATALOG_CTE} SELECT * FROM items"

RATINGS_TABLE = f"""WITH {VALID_RATINGS_CTE}, {_CATALOG_CTE}
SELECT user_id, item_id, rating, ts, title, genres FROM good_ratings LEFT JOIN items USING (item_id)"""

REJECTED_RATING_LINES = f"WITH {_VALIDATED_LINES_CTE} SELECT line_no, line, reason FROM judged WHERE reason IS NOT NULL"

CATALOG_GAPS = f"""WITH {VALID_RATINGS_CTE}, {_CATALOG_CTE}
SELECT item_id, 'unlisted' AS gap, count(*) AS n_ratings FROM good_ratings ANTI JOIN items USING (item_id) GROUP BY 1
UNION ALL SELECT item_id, 'unrated', 0 FROM items ANTI JOIN good_ratings USING (item_id)"""

SPLIT_SIZES = f"""WITH {ALL_RATINGS_CTE}, {DEV_CTE}
SELECT split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       avg(rating) AS mean_rating, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (title IS NULL) AS n_untitled
FROM (SELECT * FROM pool UNION ALL SELECT *, 'dev' FROM dev) GROUP BY split"""

COVERED_TEST_RATINGS = """SELECT * FROM test_ratings
WHERE user_id IN (SELECT user_id FROM train_ratings) AND item_id IN (SELECT item_id FROM train_ratings)"""

UNCOVERED_TEST_RATINGS = f"""SELECT *, CASE WHEN item_id IN (SELECT item_id FROM train_ratings) THEN 'user'
    WHEN user_id IN (SELECT user_id FROM train_ratings) THEN 'item' ELSE 'both' END AS unseen
FROM (SELECT * FROM test_ratings EXCEPT ALL {COVERED_TEST_RATINGS})"""

REPAIRED_SPLIT = """WITH judged AS (
    SELECT *, user_id NOT IN (SELECT user_id FROM train_ratings)
           OR item_id NOT IN (SELECT item_id FROM train_ratings) AS moved
    FROM test_ratings)
SELECT *, 'train' AS split, false AS moved FROM train_ratings
UNION ALL SELECT * EXCLUDE (moved), CASE WHEN moved THEN 'train' ELSE 'test' END, moved FROM judged"""


def _holdout_audit_sql(holdout: str, train_table: str) -> str:
    keys_match = "f.user_id = h.user_id AND f.item_id = h.item_id"
    values_match = " AND ".join(
        f"f.{column} IS NOT DISTINCT FROM h.{column}"
        for column in ("rating", "ts", "title", "genres")
    )
    return f"""SELECT '{holdout}' AS holdout, count(*) AS n_rows, count(*) FILTER (NOT has_user) AS n_unseen_user,
        count(*) FILTER (NOT has_item) AS n_unseen_item, count(*) FILTER (has_user AND has_item) AS n_covered,
        count(*) FILTER (has_pair) AS n_pair_seen, count(*) FILTER (has_row) AS n_row_seen
    FROM (SELECT user_id IN (SELECT user_id FROM {train_table}) AS has_user,
                 item_id IN (SELECT item_id FROM {train_table}) AS has_item,
                 EXISTS (SELECT 1 FROM {train_table} f WHERE {keys_match}) AS has_pair,
                 EXISTS (SELECT 1 FROM {train_table} f WHERE {keys_match} AND {values_match}) AS has_row
          FROM {holdout}_ratings h)"""


HOLDOUT_AUDIT = f"WITH {DEV_CTE} {_holdout_audit_sql('test', 'train_ratings')} UNION ALL {_holdout_audit_sql('validation', 'dev')}"

REPEATED_PAIRS = f"""WITH {ALL_RATINGS_CTE}
SELECT user_id, item_id, count(*) AS n_rows, count(DISTINCT split)::INT AS n_snapshots, min(rating) AS min_rating,
       max(rating) AS max_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM pool GROUP BY user_id, item_id HAVING count(*) > 1"""

MERGED_RATINGS = f"""WITH {VALID_FEED_CTE},
sides AS (
    SELECT user_id, item_id, rating, ts, false AS from_feed FROM train_ratings
    UNION ALL SELECT user_id, item_id, rating, ts, true FROM usable)
SELECT user_id, item_id, rating, ts,
       CASE WHEN bool_and(from_feed) OVER (PARTITION BY user_id, item_id) THEN 'inserted'
            WHEN from_feed THEN 'updated' ELSE 'kept' END AS outcome
FROM sides
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC, from_feed) = 1"""
