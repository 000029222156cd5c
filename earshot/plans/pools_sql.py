"""DuckDB reference queries for the jobs in :mod:`pools`."""

from earshot.plans.inputs_sql import CELLS, LABELS


def _build_pools_sql(table: str, group_col: str) -> str:
    """Build CTEs that reduce ratings to artist scores per group and keep each group's top ten."""
    return f"""
scores AS (
    SELECT {group_col}, artist, len(ratings) AS n_ratings,
           list_reduce(ratings, lambda s, r: (s + r) / 2
               + CASE WHEN s > neutral AND r > neutral THEN 1
                      WHEN s < neutral AND r < neutral THEN -1 ELSE 0 END) AS score
    FROM (SELECT {group_col}, artist, list(rating ORDER BY rating DESC) AS ratings FROM {table}
          WHERE {group_col} IS NOT NULL AND artist IS NOT NULL AND rating IS NOT NULL GROUP BY ALL),
         (SELECT avg(rating) AS neutral FROM cells)),
pools AS (
    SELECT {group_col}, row_number() OVER (PARTITION BY {group_col} ORDER BY score DESC, artist)::INT AS place,
           artist, score, n_ratings
    FROM scores QUALIFY place <= 10)"""


CLUSTER_POOLS = f"{LABELS}, {_build_pools_sql('members', 'cluster_id')}"

CLUSTER_RATING_COUNTS = f"""{LABELS}
SELECT cluster_id, artist, rating::INT AS rating, count(*) AS n_rows FROM members
WHERE artist IS NOT NULL AND rating IS NOT NULL GROUP BY ALL"""

CLUSTER_RATINGS_RANKED = f"""{LABELS}
SELECT row_id, cluster_id,
       row_number() OVER (PARTITION BY cluster_id ORDER BY rating DESC, row_id) AS place,
       artist, rating
FROM members WHERE rating IS NOT NULL"""

CLUSTER_ARTIST_SCORES = f"{CLUSTER_POOLS} SELECT * FROM scores"

CLUSTER_TOP_ARTISTS = f"{CLUSTER_POOLS} SELECT * FROM pools"

COUNTRY_TOP_ARTISTS = (
    f"{CELLS}, {_build_pools_sql('rated', 'country')} SELECT * FROM pools"
)
