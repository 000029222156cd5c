"""Shared common table expressions (CTEs) for the DuckDB queries in the other ``*_sql`` modules.

The queries expect each input table to be registered as a view of the same name. They prioritize
readability, using the cross joins, windows and row-by-row reductions that the Spark jobs avoid.
"""


def signup_day(column: str) -> str:
    """Return a SQL expression that parses ``column`` as a signup date, or null if invalid."""
    pattern = "[A-Za-z]{3} [0-9]{1,2}, [1-9][0-9]{3}"
    return (
        f"CASE WHEN regexp_full_match({column}, '{pattern}')"
        f" THEN try_strptime({column}, '%b %d, %Y')::DATE END"
    )


AGE_GROUP = """
    CASE WHEN age >= 0 AND age < 100 AND NOT isnan(age)
         THEN (floor(age)::INT // 10 * 10) || '-' || (floor(age)::INT // 10 * 10 + 9) END"""


def rated_rows_sql(table: str) -> str:
    """Return a query that adds signup date, age group and rating to every row of ``table``."""
    return f"""
    SELECT *,
           CASE WHEN plays <> max(plays) OVER () AND signup_key IS NOT NULL
                 AND avg(plays) OVER () <> 0
                THEN round_even(greatest(1, least(5, plays / avg(plays) OVER () * 5)
                     - 0.05::DOUBLE * (max(signup_key) OVER () - signup_key)
                       / max(signup_key) OVER ()), 0)
           END AS rating
    FROM (SELECT *, {signup_day("signup_date")} AS signup_day,
                 strftime(signup_day, '%Y%m%d')::INT AS signup_key, {AGE_GROUP} AS age_group
          FROM {table})"""


RATED = f"""
WITH rated AS ({rated_rows_sql("listens")}),
age_groups AS (SELECT low || '-' || (low + 9) AS age_group FROM range(0, 100, 10) t(low))"""

CELLS = f"""{RATED},
cohort AS (SELECT * FROM rated WHERE age_group = '20-29'),
profiles AS (
    SELECT user_id, gender, age, country FROM cohort WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY artist NULLS LAST, row_id) = 1),
group_cells AS (
    SELECT age_group, artist, user_id, coalesce(sum(rating), 0) AS rating FROM rated
    WHERE age_group IS NOT NULL AND artist IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL),
cells AS (SELECT artist, user_id, rating FROM group_cells WHERE age_group = '20-29')"""

MATRIX = f"""{CELLS},
users AS (
    SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_pos
    FROM cells GROUP BY user_id),
artists AS (
    SELECT *, row_number() OVER (ORDER BY artist) - 1 AS artist_pos,
           row_number() OVER (ORDER BY rating_sum DESC, artist)::INT AS place,
           CASE WHEN rating_mean > overall_mean THEN overall_mean + rating_mean / (3 * overall_mean)
                WHEN rating_mean < overall_mean THEN overall_mean - rating_mean / (3 * overall_mean)
                ELSE overall_mean END AS fill
    FROM (SELECT artist, count(*) AS n_cells, sum(rating) AS rating_sum, avg(rating) AS rating_mean,
                 (SELECT avg(rating) FROM cells) AS overall_mean
          FROM cells GROUP BY artist))"""

FEATURES = f"""{CELLS},
vocabulary AS (
    SELECT feature, (row_number() OVER (ORDER BY kind, feature) - 1)::INT AS feature_pos, n_rows
    FROM (SELECT 0 AS kind, 'age' AS feature, count(*) FILTER (isfinite(age)) AS n_rows FROM listens
          UNION ALL SELECT 1, 'gender=' || gender, count(*) FROM listens GROUP BY gender
          UNION ALL SELECT 2, 'country=' || country, count(*) FROM listens GROUP BY country)
    WHERE feature IS NOT NULL),
people AS (
    SELECT *, NOT coalesce(isfinite(age), false) AS age_imputed,
           if(isfinite(age), age, (SELECT coalesce(avg(age), 0) FROM listens WHERE isfinite(age)))
               AS age_value
    FROM (SELECT false AS is_new, row_id, user_id, gender, age, country FROM listens
          UNION SELECT true, row_id, user_id, gender, age, country FROM new_users))"""

LABELS = f"""{FEATURES},
centers AS (
    SELECT * FROM (SELECT DISTINCT cluster_id, vocabulary.feature FROM cluster_centers, vocabulary)
    LEFT JOIN cluster_centers USING (cluster_id, feature)),
distances AS (
    SELECT age_value, gender, country, cluster_id,
           sum(pow(CASE WHEN feature = 'age' THEN age_value
                        WHEN feature IN ('gender=' || gender, 'country=' || country) THEN 1
                        ELSE 0 END - coalesce(weight, 0), 2)) AS squared_distance
    FROM (SELECT DISTINCT age_value, gender, country FROM people), centers
    GROUP BY ALL),
labels AS (
    SELECT p.*, cluster_id, squared_distance
    FROM people p JOIN distances d ON p.age_value = d.age_value
     AND p.gender IS NOT DISTINCT FROM d.gender AND p.country IS NOT DISTINCT FROM d.country
    QUALIFY row_number()
        OVER (PARTITION BY is_new, row_id ORDER BY squared_distance, cluster_id) = 1),
members AS (
    SELECT rated.*, cluster_id, age_value FROM rated JOIN labels USING (row_id) WHERE NOT is_new)"""
