"""DuckDB reference query for the job in :mod:`lookups`."""

from earshot.plans.inputs_sql import CELLS

KEYED_STORE_LOOKUPS = f"""{CELLS}
SELECT entry_id, side, artist, user_id, rating, gender, age, country,
       list_inner_product(u.factors, v.factors) AS prediction
FROM (SELECT entry_id, 'artist' AS side, cells.* FROM watchlist JOIN cells USING (artist)
      UNION ALL SELECT entry_id, 'user', cells.* FROM watchlist JOIN cells USING (user_id))
JOIN profiles USING (user_id)
LEFT JOIN user_factors u USING (user_id) LEFT JOIN artist_factors v USING (artist)"""
