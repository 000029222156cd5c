"""DuckDB reference queries for the exact and approximate jobs in :mod:`profile`."""

from earshot.plans.inputs_sql import AGE_GROUP, RATED

LISTENING_PROFILE_REPORT = f"""{RATED}
SELECT count(*) AS n_rows, 9 AS n_columns, count(DISTINCT user_id) AS n_users,
       count(DISTINCT artist) AS n_artists, count(DISTINCT country) AS n_countries,
       count(DISTINCT age) FILTER (NOT isnan(age)) AS n_ages,
       min(plays) AS min_plays, max(plays) AS max_plays, avg(plays) AS mean_plays,
       count(*) FILTER (plays = (SELECT max(plays) FROM listens)) AS n_outlier_rows,
       max(age) FILTER (NOT isnan(age)) AS max_age,
       min(signup_day) AS first_signup, max(signup_day) AS last_signup
FROM rated"""

SIGNUP_DATE_KEYS = f"{RATED} SELECT row_id, signup_day, signup_key FROM rated"

FIRST_AND_LAST_SIGNUPS = f"""{RATED}
SELECT edge, row_id, user_id, artist, plays, signup_day
FROM rated JOIN (SELECT 'first' AS edge, min(signup_day) AS signup_day FROM rated
                 UNION ALL SELECT 'last', max(signup_day) FROM rated) USING (signup_day)"""

LISTEN_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) - count({name}) AS n_missing,"
    f" count({name}) AS n_present"
    " FROM (SELECT * REPLACE (if(isnan(age), NULL, age) AS age) FROM listens)"
    for name in "row_id user_id artist_id artist plays gender age country signup_date".split()
)

LISTEN_VALIDATION_COUNTS = f"""{RATED},
clean AS (SELECT * REPLACE (if(isnan(age), NULL, age) AS age) FROM rated)
SELECT 'label_missing' AS check_name, count(*) AS n_rows, min(row_id) AS first_row_id
    FROM clean WHERE user_id IS NULL OR artist IS NULL
UNION ALL SELECT 'plays_invalid', count(*), min(row_id) FROM clean WHERE coalesce(plays, -1) < 0
UNION ALL SELECT 'gender_unknown', count(*), min(row_id) FROM clean WHERE gender NOT IN ('f', 'm')
UNION ALL SELECT 'age_implausible', count(*), min(row_id) FROM clean WHERE age < 0 OR age >= 100
UNION ALL SELECT 'signup_invalid', count(*), min(row_id) FROM clean WHERE signup_day IS NULL
UNION ALL SELECT 'pair_repeated', count(*), min(row_id) FROM clean c
    WHERE EXISTS (SELECT 1 FROM clean o
                  WHERE o.user_id = c.user_id AND o.artist = c.artist AND o.row_id < c.row_id)
UNION ALL SELECT 'profile_conflict', count(*), min(row_id) FROM clean
    WHERE user_id IN (SELECT user_id FROM (SELECT DISTINCT user_id, gender, age, country FROM clean)
                      GROUP BY user_id HAVING count(*) > 1)"""

LISTENS_WITHOUT_OUTLIER = """
SELECT row_id, user_id, artist, plays FROM listens
WHERE plays IS NULL OR plays < (SELECT max(plays) FROM listens)"""

TOP_PLAY_ROWS = """
SELECT row_number() OVER (ORDER BY plays DESC NULLS LAST, row_id)::INT AS place,
       row_id, user_id, artist, plays
FROM listens QUALIFY place <= 100"""

ROWS_PER_USER = """
SELECT user_id, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, user_id) AS place
FROM listens WHERE user_id IS NOT NULL GROUP BY user_id"""

DEMOGRAPHIC_VALUE_COUNTS = f"""{RATED}
SELECT attribute, label, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       row_number() OVER (PARTITION BY attribute ORDER BY count(*) DESC, label) AS place
FROM (SELECT user_id, 'gender' AS attribute, gender AS label FROM rated
      UNION ALL SELECT user_id, 'country', country FROM rated
      UNION ALL SELECT user_id, 'age_group', age_group FROM rated)
WHERE label IS NOT NULL GROUP BY attribute, label"""

PLAYS_BY_AGE_GROUP = f"""{RATED}
SELECT age_group, count(row_id) AS n_rows, avg(plays) AS mean_plays
FROM age_groups LEFT JOIN rated USING (age_group) GROUP BY age_group"""

PLAYS_BY_GENDER = """
SELECT gender, count(*) AS n_rows, avg(plays) AS mean_plays
FROM listens WHERE gender IS NOT NULL GROUP BY gender"""

EXACT_DISTINCT_COUNTS = """
SELECT country, count(*), count(DISTINCT user_id), count(DISTINCT artist)
FROM listens WHERE country IS NOT NULL GROUP BY country"""

SORTED_PLAYS_BY_AGE_GROUP = f"""
SELECT {AGE_GROUP} AS age_group, list(plays ORDER BY plays)
FROM listens WHERE plays IS NOT NULL AND age_group IS NOT NULL GROUP BY ALL"""

ROWS_PER_ARTIST = (
    "SELECT artist, count(*) FROM listens WHERE artist IS NOT NULL GROUP BY artist"
)
