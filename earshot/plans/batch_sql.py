"""DuckDB reference query for the job in :mod:`batch`."""

from earshot.plans.ingest_sql import CHECKED_LINES
from earshot.plans.inputs_sql import MATRIX

FULL_BATCH_RUN = f"""{CHECKED_LINES},
listens AS (
    SELECT * EXCLUDE (signup_day, signup_key), strftime(signup_day, '%b %d, %Y') AS signup_date
    FROM accepted),
{MATRIX.replace("WITH", "", 1)}
SELECT 'listens' AS output_name, count(*) AS n_rows FROM listens
UNION ALL SELECT 'quarantine', count(*) FROM checked
    WHERE outcome NOT IN ('header', 'blank', 'accepted')
UNION ALL SELECT 'ratings', count(rating) FROM rated
UNION ALL SELECT 'cells', count(*) FROM cells
UNION ALL SELECT 'user_factors', count(*) FROM users
UNION ALL SELECT 'artist_factors', count(*) FROM artists
UNION ALL SELECT 'recommendations', coalesce(sum(least(10, n_unheard)), 0)::BIGINT
    FROM (SELECT (SELECT count(*) FROM artists) - count(*) AS n_unheard FROM cells GROUP BY user_id)
UNION ALL SELECT 'new_user_clusters', count(DISTINCT row_id) FROM new_users
    WHERE EXISTS (SELECT 1 FROM listens)"""
