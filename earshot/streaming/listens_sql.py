"""DuckDB reference queries for the results of the :mod:`listens` jobs over the full input."""

from earshot.plans.ingest_sql import CHECKED_LINES
from earshot.plans.inputs_sql import AGE_GROUP
from earshot.plans.pools_sql import CLUSTER_TOP_ARTISTS

STREAM_CSV_PLAYS_BY_AGE_GROUP = f"""{CHECKED_LINES}
SELECT {AGE_GROUP} AS age_group, count(*) AS n_rows, avg(plays) AS mean_plays,
       max(plays) AS max_plays
FROM accepted WHERE age_group IS NOT NULL GROUP BY ALL"""

STREAM_LATEST_LISTENS = """
SELECT row_id, update_id, user_id, artist, plays, counted_at,
       count(DISTINCT update_id) OVER (PARTITION BY row_id) AS n_versions
FROM listen_updates
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY counted_at DESC, update_id DESC) = 1"""

STREAM_CLUSTER_TOP_ARTISTS = CLUSTER_TOP_ARTISTS
