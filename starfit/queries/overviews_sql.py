"""DuckDB reference SQL for the only query in `overviews` with an exact result."""

HEAVILY_RATED_ITEMS = """SELECT item_id, count(*) AS approx_n, (SELECT count(*) FROM train_ratings) AS n_total
FROM train_ratings GROUP BY item_id HAVING 1000 * count(*) >= (SELECT count(*) FROM train_ratings)"""
