"""DuckDB reference queries for the exact (non-approximate) jobs in :mod:`recommendations`."""

from earshot.plans.inputs_sql import CELLS
from earshot.plans.pools_sql import CLUSTER_POOLS

_PERSONALIZED_CTE = """
personal AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, artist)::INT AS slot,
           artist, prediction
    FROM (SELECT user_id, artist, list_inner_product(u.factors, v.factors) AS prediction
          FROM (SELECT * FROM user_factors SEMI JOIN cells USING (user_id)) u,
               (SELECT * FROM artist_factors SEMI JOIN cells USING (artist)) v)
    ANTI JOIN cells USING (user_id, artist)
    QUALIFY slot <= 10)"""

TOP_ARTISTS_PER_USER = f"{CELLS}, {_PERSONALIZED_CTE} SELECT * FROM personal"

HYBRID_RECOMMENDATIONS = f"""{CLUSTER_POOLS}, {_PERSONALIZED_CTE},
requests AS (SELECT row_id, user_id, cluster_id FROM labels WHERE is_new)
SELECT row_id, slot, user_id, 'history' AS basis, artist
FROM requests JOIN personal USING (user_id) WHERE slot <= 5
UNION ALL
SELECT row_id, place, user_id, 'demographic', artist
FROM (SELECT * FROM requests ANTI JOIN personal USING (user_id)) JOIN pools USING (cluster_id)
WHERE place <= 5"""

SIMILAR_ARTISTS = f"""{CELLS},
liked AS (
    SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY artist)) AS length
    FROM cells WHERE rating > 0),
neighbours AS (
    SELECT a.artist, b.artist AS similar_artist, count(*) AS n_shared,
           sum(a.rating * b.rating) / max(a.length * b.length) AS similarity
    FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.artist <> b.artist
    GROUP BY ALL HAVING count(*) >= 2)
SELECT artist, row_number()
           OVER (PARTITION BY artist ORDER BY round(similarity, 9) DESC, similar_artist)::INT place,
       similar_artist, n_shared, similarity
FROM neighbours QUALIFY place <= 10"""

NEIGHBOUR_RECOMMENDATIONS = f"""{CELLS},
candidates AS (
    SELECT user_id, similar_artist AS artist, sum(rating * similarity) AS score,
           count(*) AS n_sources,
           first(cells.artist ORDER BY round(rating * similarity, 9) DESC, cells.artist) because_of
    FROM cells JOIN ({SIMILAR_ARTISTS}) USING (artist) WHERE rating > 0
    GROUP BY user_id, similar_artist)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, artist)::INT AS slot,
       artist, score, n_sources, because_of
FROM candidates ANTI JOIN cells USING (user_id, artist) QUALIFY slot <= 10"""
