"""DuckDB reference queries for the single-step jobs in :mod:`descent`."""

from earshot.plans.inputs_sql import MATRIX

_GRADIENT_STEPS = f"""{MATRIX},
old_users AS (
    SELECT user_id, component::INT AS component, coalesce(factors[component], 0.5) AS u
    FROM users LEFT JOIN user_factors USING (user_id), range(1, 15) t(component)),
old_artists AS (
    SELECT artist, component::INT AS component, coalesce(factors[component], 0.5) AS v
    FROM artists LEFT JOIN artist_factors USING (artist), range(1, 15) t(component)),
moved_users AS (
    SELECT user_id, component, u AS previous, u + 2 * 0.01 * (sum(residual * v) - 5 * u) AS factor
    FROM (SELECT *, rating - sum(u * v) OVER (PARTITION BY artist, user_id) AS residual
          FROM cells JOIN old_users USING (user_id) JOIN old_artists USING (artist, component))
    GROUP BY user_id, component, u),
moved_artists AS (
    SELECT artist, component, v AS previous, v + 2 * 0.01 * (sum(residual * u) - 5 * v) AS factor
    FROM (SELECT artist, component, v, factor AS u,
                 rating - sum(factor * v) OVER (PARTITION BY artist, user_id) AS residual
          FROM cells JOIN moved_users USING (user_id) JOIN old_artists USING (artist, component))
    GROUP BY artist, component, v)"""

USER_FACTOR_STEP = (
    f"{_GRADIENT_STEPS} SELECT user_id, component, factor FROM moved_users"
)

ARTIST_FACTOR_STEP = (
    f"{_GRADIENT_STEPS} SELECT artist, component, factor FROM moved_artists"
)

FACTOR_STEP_CHANGES = f"""{_GRADIENT_STEPS}
SELECT side, count(*) AS n_entries, max(abs(factor - previous)) AS max_abs_change,
       max(coalesce(abs((factor - previous) / nullif(previous + 1e-10, 0)), 0)) AS max_rel_change,
       max_rel_change < 0.001 AS settled
FROM (SELECT 'user' AS side, previous, factor FROM moved_users
      UNION ALL SELECT 'artist', previous, factor FROM moved_artists)
GROUP BY side"""
