"""DuckDB reference SQL for the queries in `penalties`.

The statements fit a model at every penalty the search could try, then replay the search on the resulting RMSE curve.
"""

from starfit.queries.loading_sql import DEV_CTE
from starfit.queries.models_sql import build_effects_ctes, with_groups_sql
from starfit.queries.residuals_sql import (
    BEST_ITEM_PENALTY,
    PENALTY_GRID,
    time_model_ctes,
)

_CANDIDATE_PENALTIES = "SELECT quarters / 4 FROM range(-3, 44) AS steps (quarters)"

_METHOD_LABEL = """CASE step WHEN 0 THEN 'mean rating' WHEN 1 THEN 'item effect' WHEN 2 THEN 'item and user effects'
    WHEN 3 THEN 'item, user and item age effects' WHEN 4 THEN 'item, user and item group effects'
    ELSE 'item, user, item group and user group effects' END"""


def _rmse_curves_sql(
    lams: str, train: str = "train_ratings", holdout: str = "test_ratings"
) -> str:
    """Build a query returning `(step, lam, n_scored, rmse)` for every model except the time model."""
    return f"""WITH {build_effects_ctes(train, holdout, lams)}
    SELECT step, lam, count(*) AS n_scored, sqrt(avg(
        (rating - mu - (step >= 1)::INT * b_i - (step >= 2)::INT * b_u
                - (step >= 4)::INT * b_ui - (step >= 5)::INT * b_iu) ^ 2)) AS rmse
    FROM scored, (VALUES (0), (1), (2), (4), (5)) AS steps (step) WHERE covered GROUP BY step, lam"""


def _search(curves_sql: str) -> str:
    """Build the coarse-to-fine search CTEs: `trials` (11 per model step) and `best` (each step's best trial)."""
    ctes = [
        f"curves AS ({curves_sql})",
        "upto1 AS (SELECT *, ((lam + 1) / 2)::INT AS trial, 1 AS round_no FROM curves WHERE lam IN (1, 3, 5, 7, 9))",
    ]
    for round_no, lam_offset in ((2, 1), (3, 0.5), (4, 0.25)):
        ctes.append(f"""upto{round_no} AS (
        SELECT * FROM upto{round_no - 1} UNION ALL
        SELECT c.*, {2 * round_no + 2} + (c.lam > b.lam)::INT, {round_no} FROM curves c
        JOIN (SELECT step, first(lam ORDER BY rmse, trial) AS lam FROM upto{round_no - 1} GROUP BY step) b
        ON c.step = b.step AND abs(c.lam - b.lam) = {lam_offset})""")
    ctes.append(
        """trials AS (SELECT * FROM upto4),
    best AS (SELECT * FROM trials QUALIFY row_number() OVER (PARTITION BY step ORDER BY rmse, trial) = 1)"""
    )
    return ",\n".join(ctes)


_TUNING_CTES = _search(_rmse_curves_sql(_CANDIDATE_PENALTIES))

_REFIT_CTES = f"""{DEV_CTE}, {_TUNING_CTES},
refitted AS (
    SELECT * FROM ({_rmse_curves_sql("SELECT lam FROM best", "dev", "validation_ratings")}) SEMI JOIN best USING (step, lam))"""

ITEM_MODEL_GRID = f"""SELECT lam, n_scored, rmse, row_number() OVER (ORDER BY round(rmse, 12), lam) = 1 AS is_best
FROM ({_rmse_curves_sql(PENALTY_GRID)}) WHERE step = 1"""

DEEPER_MODEL_CURVES = (
    f"SELECT step, lam, rmse FROM ({_rmse_curves_sql(PENALTY_GRID)}) WHERE step >= 2"
)

ITEM_USER_TRIALS = f"""WITH {_TUNING_CTES}
SELECT trial, round_no, lam, rmse, arg_min(lam, (rmse, trial)) OVER so_far AS best_lam,
       min(rmse) OVER so_far AS best_rmse
FROM trials WHERE step = 2 WINDOW so_far AS (ORDER BY trial)"""

SEARCH_AGREEMENT = f"""WITH {_TUNING_CTES},
grid AS (SELECT * FROM curves WHERE step = 1 AND lam BETWEEN 0 AND 10 ORDER BY rmse, lam LIMIT 1)
SELECT g.lam AS grid_lam, g.rmse AS grid_rmse, b.lam AS search_lam, b.rmse AS search_rmse,
       g.lam = b.lam AS same_lam, abs(g.rmse - b.rmse) <= 1e-12 AS same_rmse
FROM grid g JOIN best b USING (step)"""

TUNED_ITEM_GROUP_MODEL = (
    f"WITH {_TUNING_CTES} SELECT lam, rmse FROM best WHERE step = 4"
)
TUNED_FULL_MODEL = f"WITH {_TUNING_CTES} SELECT lam, rmse FROM best WHERE step = 5"

_USER_FIRST_CURVES = f"""WITH penalties AS (
        SELECT lam::DOUBLE AS lam, (SELECT avg(rating) FROM train_ratings) AS mu FROM ({_CANDIDATE_PENALTIES}) AS given (lam)),
    users AS (
        SELECT lam, mu, user_id, sum(rating - mu) / (count(*) + lam) AS b_u
        FROM train_ratings, penalties GROUP BY lam, mu, user_id),
    items AS (
        SELECT lam, item_id, sum(rating - mu - b_u) / (count(*) + lam) AS b_i
        FROM train_ratings JOIN users USING (user_id) GROUP BY lam, item_id)
    SELECT step, lam, sqrt(avg((rating - CASE step
        WHEN 'user_only' THEN mu + b_u ELSE least(5, greatest(0.5, mu + b_u + b_i)) END) ^ 2)) AS rmse
    FROM test_ratings JOIN users USING (user_id) JOIN items USING (lam, item_id),
         (VALUES ('user_only'), ('user_item_clipped')) AS models (step)
    GROUP BY step, lam"""

TUNED_USER_FIRST_MODELS = (
    f"WITH {_search(_USER_FIRST_CURVES)} SELECT step AS model, lam, rmse FROM best"
)

BASELINE_COMPARISON = f"""WITH {_REFIT_CTES}
SELECT b.lam AS baseline_lam, b.rmse AS baseline_rmse, f.lam AS final_lam, f.rmse AS final_rmse,
       f.rmse / b.rmse AS ratio
FROM refitted b, refitted f WHERE b.step = 2 AND f.step = 5"""

LEADERBOARD_ON_TEST = f"""WITH {_TUNING_CTES},
standings AS (
    SELECT step, lam, n_scored, rmse FROM best WHERE step <> 1
    UNION ALL SELECT * FROM curves WHERE step = 1 AND lam = ({BEST_ITEM_PENALTY})
    UNION ALL (
        WITH {time_model_ctes(BEST_ITEM_PENALTY)}
        SELECT 3, any_value(lam), count(pred), sqrt(avg((rating - pred) ^ 2)) FROM timed))
SELECT step, {_METHOD_LABEL} AS method, CASE WHEN step > 0 THEN lam END AS lam, n_scored, rmse FROM standings"""

LEADERBOARD_ON_VALIDATION = f"""WITH {_REFIT_CTES}
SELECT step, {_METHOD_LABEL} AS method, CASE WHEN step > 0 THEN lam END AS lam, n_scored, rmse FROM refitted"""


def _train_holdout_sql(fold: int) -> list[str]:
    return [
        f"(FROM folded WHERE fold {comparison} {fold})" for comparison in ("!=", "=")
    ]


def _fold_curves_sql(fold: int) -> str:
    """Build a query for one fold's RMSE curves, using models fitted separately on the other folds."""
    return f"SELECT {fold} AS fold, * FROM ({_rmse_curves_sql(_CANDIDATE_PENALTIES, *_train_holdout_sql(fold))})"


_FOLD_CTES = f"{DEV_CTE}, folded AS (SELECT *, (1 + ((user_id::HUGEINT + item_id) % 5 + 5) % 5)::INT AS fold FROM dev)"

CROSS_VALIDATED_MODELS = f"""WITH {_FOLD_CTES},
fold_curves AS MATERIALIZED ({" UNION ALL ".join(map(_fold_curves_sql, range(1, 6)))}),
{_search("SELECT step, lam, sqrt(sum(n_scored * rmse ^ 2) / sum(n_scored)) AS rmse FROM fold_curves GROUP BY ALL")}
SELECT step, fold, lam, (SELECT count(*) FROM folded WHERE folded.fold = folds.fold) AS n_rows,
       coalesce(n_scored, 0) AS n_scored, fold_curves.rmse, best.rmse AS cv_rmse
FROM (VALUES (1), (2), (4), (5)) AS steps (step) CROSS JOIN (VALUES (1), (2), (3), (4), (5)) AS folds (fold)
LEFT JOIN best USING (step) LEFT JOIN fold_curves USING (step, fold, lam)"""

OUT_OF_FOLD_PREDICTIONS = f"""WITH {_FOLD_CTES},
held AS ({" UNION ALL ".join(f"(WITH {build_effects_ctes(*_train_holdout_sql(fold))} FROM scored)" for fold in range(1, 6))})
SELECT user_id, item_id, rating, ts, fold,
       {", ".join(f"if(covered, {term}, NULL) AS {term}" for term in ("mu", "b_i", "b_u", "b_ui", "b_iu"))},
       mu + b_i + b_u + b_ui + b_iu AS pred
FROM held"""

_POOLED_YEAR_CURVES = "SELECT step, lam, sqrt(sum(n_scored * rmse ^ 2) / sum(n_scored)) AS rmse FROM year_curves GROUP BY ALL"

# Left joins prevent join reordering, so items and users are never joined to each other on year and penalty alone.
MODELS_TUNED_BY_YEAR = f"""WITH {DEV_CTE},
dated AS (
    SELECT user_id, item_id, rating, item_group, user_group, year(make_timestamp(ts * 1000000))::INT AS year
    FROM {with_groups_sql("dev")} WHERE ts BETWEEN -62135596800 AND 253402300799),
years AS (SELECT year, count(*) AS n_rows FROM dated WHERE year > (SELECT min(year) FROM dated) GROUP BY year),
earlier AS (SELECT d.* REPLACE (y.year AS year) FROM dated d JOIN years y ON d.year < y.year),
means AS (FROM (SELECT year, avg(rating) AS mu FROM earlier GROUP BY year), ({_CANDIDATE_PENALTIES}) AS given (lam)),
items AS (
    SELECT year, lam, item_id, sum(rating - mu) / (count(*) + lam) AS b_i
    FROM earlier NATURAL JOIN means GROUP BY year, lam, item_id),
after_item AS (SELECT *, rating - mu - b_i AS error FROM earlier NATURAL LEFT JOIN means NATURAL LEFT JOIN items),
users AS (SELECT year, lam, user_id, sum(error) / (count(*) + lam) AS b_u FROM after_item GROUP BY year, lam, user_id),
tastes AS (
    SELECT year, lam, user_id, item_group, sum(error - b_u) / (count(*) + lam) AS b_ui
    FROM after_item NATURAL LEFT JOIN users GROUP BY year, lam, user_id, item_group),
audiences AS (
    SELECT year, lam, item_id, user_group, sum(error - b_u - b_ui) / (count(*) + lam) AS b_iu
    FROM after_item NATURAL LEFT JOIN users NATURAL LEFT JOIN tastes GROUP BY year, lam, item_id, user_group),
year_curves AS MATERIALIZED (
    SELECT step, year, lam, count(b_i + b_u) AS n_scored, sqrt(avg(
        (rating - mu - b_i - (step >= 2)::INT * b_u
                - (step >= 4)::INT * coalesce(b_ui, 0) - (step >= 5)::INT * coalesce(b_iu, 0)) ^ 2)) AS rmse
    FROM dated NATURAL JOIN means NATURAL LEFT JOIN items NATURAL LEFT JOIN users NATURAL LEFT JOIN tastes
    NATURAL LEFT JOIN audiences, (VALUES (1), (2), (4), (5)) AS steps (step)
    GROUP BY step, year, lam HAVING n_scored > 0),
{_search(_POOLED_YEAR_CURVES)}
SELECT step, year, lam, n_rows, coalesce(n_scored, 0) AS n_scored, year_curves.rmse, best.rmse AS cv_rmse
FROM (VALUES (1), (2), (4), (5)) AS steps (step) CROSS JOIN years
LEFT JOIN best USING (step) LEFT JOIN year_curves USING (step, year, lam)"""
