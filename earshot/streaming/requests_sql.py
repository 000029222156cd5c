"""DuckDB reference queries for the results of the :mod:`requests` jobs over the full input."""

from earshot.plans.inputs_sql import LABELS
from earshot.plans.scoring_sql import SCORED_REQUESTS

STREAM_CLUSTER_ARRIVALS = f"""{LABELS}
SELECT requested_at::DATE AS request_day, cluster_id, count(*) AS n_requests,
       count(*) FILTER (age_imputed) AS n_age_imputed,
       count(*) FILTER ('gender=' || gender NOT IN (SELECT feature FROM vocabulary)
                     OR 'country=' || country NOT IN (SELECT feature FROM vocabulary)) AS n_unseen
FROM labels JOIN (SELECT DISTINCT row_id, requested_at FROM new_users) USING (row_id)
WHERE is_new GROUP BY request_day, cluster_id"""

STREAM_SCORE_REQUESTS = f"""{SCORED_REQUESTS}
SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS n_requests,
       count(prediction) AS n_scored, avg(prediction) AS mean_prediction
FROM scored GROUP BY ALL"""
