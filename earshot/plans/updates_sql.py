"""DuckDB reference queries for the jobs in :mod:`updates`."""

from earshot.plans.inputs_sql import rated_rows_sql

_MERGED = """
WITH winners AS (
    SELECT * EXCLUDE (update_id, counted_at) FROM listen_updates
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY counted_at DESC, update_id DESC) = 1),
merged AS (
    SELECT *, 'kept' AS outcome FROM listens ANTI JOIN winners USING (row_id)
    UNION ALL BY NAME
    SELECT *, if(row_id IN (SELECT row_id FROM listens), 'updated', 'inserted') AS outcome
    FROM winners)"""

MERGE_LISTEN_UPDATES = f"""{_MERGED}
SELECT * REPLACE (if(isnan(age), NULL, age) AS age) FROM merged"""

RATING_SHIFT_AFTER_UPDATES = f"""{_MERGED}
SELECT outcome, coalesce(earlier.rating, 0)::INT AS old_rating,
       coalesce(later.rating, 0)::INT AS new_rating, count(*) AS n_rows
FROM ({rated_rows_sql("merged")}) later LEFT JOIN ({rated_rows_sql("listens")}) earlier USING (row_id)
GROUP BY ALL"""
