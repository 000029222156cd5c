"""DuckDB reference queries for the jobs in :mod:`backtests`."""

from earshot.plans.inputs_sql import CELLS, signup_day
from earshot.plans.pools_sql import CLUSTER_POOLS

# CTEs shadow the input tables: listens holds the earlier users' rows, new_users the latest signups.
COLD_START_BACKTEST = f"""
WITH dated AS (SELECT *, {signup_day("signup_date")} AS day FROM main.listens),
newcomers AS (
    SELECT user_id FROM dated WHERE user_id IS NOT NULL
    GROUP BY ALL HAVING (SELECT max(day) FROM dated) - min(day) < 365),
listens AS (SELECT * EXCLUDE (day) FROM dated ANTI JOIN newcomers USING (user_id)),
new_users AS (
    SELECT * FROM dated SEMI JOIN newcomers USING (user_id)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY user_id))
SELECT * FROM ({CLUSTER_POOLS},
popular AS (
    SELECT artist FROM listens WHERE artist IS NOT NULL
    GROUP BY artist ORDER BY count(*) DESC, artist LIMIT 10),
offers AS (
    SELECT 'cluster' AS method, cluster_id, artist, 1 AS hit FROM pools
    UNION SELECT 'popular', cluster_id, artist, 1 FROM popular, cluster_centers),
outcomes AS (
    SELECT method, cluster_id, user_id, count(*) AS n_artists, count(hit) AS hits
    FROM (SELECT DISTINCT user_id, artist FROM dated WHERE artist IS NOT NULL)
    JOIN (SELECT user_id, cluster_id FROM labels WHERE is_new) USING (user_id)
    CROSS JOIN (VALUES ('cluster'), ('popular')) methods(method)
    LEFT JOIN offers USING (method, cluster_id, artist)
    GROUP BY ALL)
SELECT method, cluster_id, count(*) AS n_users, count(*) FILTER (hits > 0) AS n_users_hit,
       sum(hits)::BIGINT AS n_hits, avg(hits / n_artists) AS mean_recall
FROM outcomes GROUP BY ALL)"""

RECOMMENDATION_HIT_RATES = f"""{CELLS},
hidden AS (
    SELECT user_id, first(artist ORDER BY rating DESC, artist) AS artist, true AS is_hit
    FROM cells GROUP BY user_id HAVING count(*) >= 2),
remaining AS (SELECT * FROM cells ANTI JOIN hidden USING (user_id, artist)),
candidates AS (
    SELECT * FROM (SELECT user_id, a.artist FROM hidden, (SELECT DISTINCT artist FROM cells) a)
    ANTI JOIN remaining USING (user_id, artist)),
scored AS (
    SELECT 'factors' AS method, user_id, artist, list_inner_product(u.factors, v.factors) AS score
    FROM candidates JOIN user_factors u USING (user_id) JOIN artist_factors v USING (artist)
    UNION ALL
    SELECT 'popular', user_id, artist, coalesce(n, 0)
    FROM candidates LEFT JOIN (SELECT artist, count(*) n FROM remaining GROUP BY 1) USING (artist)),
lists AS (
    SELECT *, row_number() OVER (PARTITION BY method, user_id ORDER BY score DESC, artist) AS slot
    FROM scored LEFT JOIN hidden USING (user_id, artist) QUALIFY slot <= 10)
SELECT method, n_users, count(is_hit) AS n_hits, n_hits / nullif(n_users, 0) AS hit_rate,
       coalesce(sum(1 / log2(slot + 1)) FILTER (is_hit), 0) / nullif(n_users, 0) AS ndcg,
       count(DISTINCT artist) AS n_artists_shown
FROM (SELECT unnest(['factors', 'popular']) AS method, (SELECT count(*) FROM hidden) AS n_users)
LEFT JOIN lists USING (method)
GROUP BY method, n_users"""
