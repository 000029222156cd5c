"""DuckDB reference queries for the jobs in :mod:`matrix`."""

from earshot.plans.inputs_sql import CELLS, MATRIX

ARTIST_FILL_VALUES = f"""{MATRIX}
SELECT artist, n_cells, rating_sum, rating_mean, overall_mean, fill FROM artists"""

TOP_ARTISTS_BY_RATING = f"""{MATRIX}
SELECT place, artist, rating_sum, n_cells AS n_listeners FROM artists WHERE place <= 10"""

TOP_ARTISTS_PER_AGE_GROUP = f"""{CELLS}
SELECT age_group,
       row_number() OVER (PARTITION BY age_group ORDER BY sum(rating) DESC, artist)::INT AS place,
       artist, sum(rating) AS rating_sum, count(*) AS n_listeners
FROM group_cells GROUP BY age_group, artist QUALIFY place <= 10"""

MATRIX_SUMMARY_PER_AGE_GROUP = f"""{CELLS}
SELECT age_group, count(DISTINCT artist) AS n_artists, count(DISTINCT user_id) AS n_users,
       count(rating) AS n_cells, n_artists * n_users - n_cells AS n_missing,
       avg(rating) AS mean_rating, n_missing / nullif(n_artists * n_users, 0) AS sparsity
FROM age_groups LEFT JOIN group_cells USING (age_group) GROUP BY age_group"""

ARTISTS_PER_USER_HISTOGRAM = f"""{CELLS}
SELECT n_artists, count(*) AS n_users
FROM (SELECT count(*) FILTER (rating <> 0) AS n_artists FROM cells GROUP BY user_id)
GROUP BY n_artists"""

MULTI_LISTENER_CELLS = f"""{CELLS}
SELECT *, count(*) OVER (PARTITION BY artist) AS n_listeners FROM cells QUALIFY n_listeners > 1"""

HOLDOUT_SPLIT = f"""{CELLS}
SELECT *, if(subset = 'test', row_number() OVER (PARTITION BY subset ORDER BY artist), NULL)
          AS holdout_no
FROM (SELECT *, if(count(*) OVER own > 1 AND user_id = min(user_id) OVER own, 'test', 'train')
                AS subset
      FROM cells WINDOW own AS (PARTITION BY artist))"""

MATRIX_AXIS_POSITIONS = f"""{MATRIX}
SELECT 'artist' AS axis, artist AS label, artist_pos AS axis_pos FROM artists
UNION ALL SELECT 'user', user_id, user_pos FROM users"""

OBSERVED_COORDINATES = f"""{MATRIX}
SELECT artist_pos, user_pos, rating
FROM cells JOIN artists USING (artist) JOIN users USING (user_id)"""

CELLS_AT_POSITIONS = f"""{MATRIX}
SELECT probe_id, artist, user_id, rating AS observed,
       if(user_id IS NULL, NULL, coalesce(rating, fill)) AS filled
FROM cell_probes LEFT JOIN artists USING (artist_pos) LEFT JOIN users USING (user_pos)
LEFT JOIN cells USING (artist, user_id)"""

ARTIST_LISTENERS = (
    f"{CELLS} SELECT * FROM cells WHERE artist IN (SELECT artist FROM watchlist)"
)

_GRID = f"""{MATRIX},
grid AS (
    SELECT artist, user_id, gender, age, country FROM artists, (users JOIN profiles USING (user_id))
    WHERE artist IN (SELECT artist FROM watchlist))"""

CANDIDATE_GRID = f"{_GRID} SELECT * FROM grid LEFT JOIN cells USING (artist, user_id)"

CANDIDATE_HISTORY_PAIRS = f"""{_GRID}
SELECT grid.artist AS candidate_artist, row_id, user_id, grid.country,
       cohort.artist AS heard_artist, rating AS heard_rating
FROM grid JOIN cohort USING (user_id)"""

_RATING_COLUMNS = ", ".join(
    f"max(rating) FILTER (place = {rank}) AS rating_{rank}" for rank in range(1, 11)
)

TOP_ARTIST_WIDE_MATRIX = f"""{MATRIX}
SELECT user_id, {_RATING_COLUMNS}
FROM cells JOIN artists USING (artist) WHERE place <= 10 GROUP BY user_id"""

TOP_ARTIST_LONG_MATRIX = f"""{MATRIX}
SELECT artist, user_id, place, rating FROM cells JOIN artists USING (artist) WHERE place <= 10"""

LEADING_BLOCK_ROWS = f"""{MATRIX}
SELECT artist_pos, artist, list(coalesce(rating, fill) ORDER BY user_pos) AS ratings,
       count(*) - count(rating) AS n_missing,
       (sum(count(*) - count(rating)) OVER ())::BIGINT AS block_missing
FROM (SELECT * FROM artists, users WHERE artist_pos < 300 AND user_pos < 300)
LEFT JOIN cells USING (artist, user_id) GROUP BY artist_pos, artist"""
