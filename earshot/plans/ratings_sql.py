"""DuckDB reference queries for the jobs in :mod:`ratings`."""

from earshot.plans.inputs_sql import CELLS, RATED

IMPLICIT_RATINGS = (
    f"{RATED} SELECT row_id, user_id, artist, age_group, rating FROM rated"
)

RATING_DISTRIBUTION = f"""{RATED}
SELECT rating::INT AS rating, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share
FROM rated WHERE rating IS NOT NULL GROUP BY rated.rating"""

COHORT_LISTENS_SORTED = f"""{CELLS}
SELECT row_id, row_number() OVER (ORDER BY artist NULLS LAST, row_id) - 1 AS sort_pos,
       user_id, artist, rating
FROM cohort"""

COHORT_USER_PROFILES = f"{CELLS} SELECT * FROM profiles"

COHORT_RATING_CELLS = f"{CELLS} SELECT * FROM cells"

SIGNUP_TENURE_REPORT = f"""{RATED}
SELECT (signup_key // 100)::INT AS signup_month, min(signup_day) AS first_signup,
       max(signup_day) AS last_signup, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       avg(plays) AS mean_plays, avg(rating) AS mean_rating,
       avg(0.05::DOUBLE * (last_key - signup_key) / last_key) AS mean_correction,
       count(*) FILTER (round_even(greatest(1, least(5, plays / overall * 5)), 0) > rating)
           AS n_lowered
FROM rated, (SELECT avg(plays) AS overall, max(signup_key) AS last_key FROM rated)
WHERE signup_key IS NOT NULL GROUP BY ALL"""
