"""DuckDB reference queries for the jobs in :mod:`scoring`."""

from earshot.plans.inputs_sql import MATRIX

PREDICTION = "list_sum([u.factors[k] * v.factors[k] FOR k IN range(1, 15)])"
_FACTOR_JOINS = (
    "LEFT JOIN user_factors u USING (user_id) LEFT JOIN artist_factors v USING (artist)"
)

SCORED_REQUESTS = f"""
WITH scored AS (
    SELECT request_id, user_id, artist,
           CASE WHEN u.factors IS NULL THEN 'unknown_user'
                WHEN v.factors IS NULL THEN 'unknown_artist' ELSE 'scored' END AS status,
           {PREDICTION} AS prediction, requested_at
    FROM (SELECT DISTINCT * FROM score_requests) {_FACTOR_JOINS})"""

SCORE_REQUESTED_PAIRS = f"{SCORED_REQUESTS} SELECT * EXCLUDE (requested_at) FROM scored"

WATCHED_USER_PREDICTIONS = f"""{MATRIX}
SELECT *, if(observed IS NULL, NULL, prediction) AS fit, prediction - observed AS deviation
FROM (SELECT user_id, artist, rating AS observed, coalesce(rating, fill) AS filled,
             {PREDICTION} AS prediction
      FROM (SELECT * FROM users, artists WHERE user_id IN (SELECT user_id FROM watchlist))
      LEFT JOIN cells USING (artist, user_id) {_FACTOR_JOINS})"""

_RESIDUALS = f"""{MATRIX},
residuals AS (
    SELECT *, rating - prediction AS residual
    FROM (SELECT artist, user_id, rating, {PREDICTION} AS prediction FROM cells {_FACTOR_JOINS}))"""

FACTOR_RESIDUALS = f"""{_RESIDUALS}
SELECT *, abs(residual) AS abs_error, residual * residual AS squared_error FROM residuals"""

FACTOR_RMSE = f"""{_RESIDUALS}
SELECT 'observed' AS scope, count(residual) AS n_pairs, sqrt(avg(residual * residual)) AS rmse
FROM residuals
UNION ALL
SELECT 'filled', count(*), sqrt(avg(pow(coalesce(rating, fill) - list_inner_product(u, v), 2)))
FROM (SELECT * FROM (SELECT user_id, factors AS u FROM users JOIN user_factors USING (user_id)),
      (SELECT artist, fill, factors AS v FROM artists JOIN artist_factors USING (artist)))
LEFT JOIN cells USING (artist, user_id)"""

PREDICTION_ERROR_BY_COUNTRY = f"""{_RESIDUALS}
SELECT country, count(*) AS n_cells, count(DISTINCT user_id) AS n_users,
       avg(-residual) AS mean_deviation, avg(abs(residual)) AS mae,
       sqrt(avg(residual * residual)) AS rmse
FROM residuals JOIN profiles USING (user_id)
WHERE residual IS NOT NULL AND country IS NOT NULL GROUP BY country"""
