"""DuckDB reference queries for the jobs in :mod:`clusters` that do not fit k-means."""

from earshot.plans.inputs_sql import FEATURES, LABELS

FEATURE_VOCABULARY = f"{FEATURES} SELECT * FROM vocabulary"

_FEATURE_VECTORS = f"""{FEATURES}
SELECT row_id, age_value, age_imputed, g.feature_pos AS gender_pos, c.feature_pos AS country_pos,
       (SELECT count(*) FROM vocabulary)::INT AS n_features
FROM people LEFT JOIN vocabulary g ON g.feature = 'gender=' || gender
LEFT JOIN vocabulary c ON c.feature = 'country=' || country"""

DEMOGRAPHIC_FEATURES = f"{_FEATURE_VECTORS} WHERE NOT is_new"

NEW_USER_FEATURES = f"{_FEATURE_VECTORS} WHERE is_new"

LISTEN_CLUSTER_LABELS = f"""{LABELS}
SELECT row_id, cluster_id, squared_distance FROM labels WHERE NOT is_new"""

NEW_USER_CLUSTERS = f"""{LABELS}
SELECT row_id, user_id, cluster_id, squared_distance FROM labels WHERE is_new"""

SAVED_DEMOGRAPHIC_MODEL = f"""{LABELS}
SELECT row_id, feature_pos, feature, if(feature = 'age', age_value, 1) AS feature_value,
       (SELECT count(*) FROM vocabulary)::INT AS n_features, cluster_id
FROM labels JOIN vocabulary ON feature IN ('age', 'gender=' || gender, 'country=' || country)
WHERE is_new"""

CLUSTER_PROFILES = f"""{LABELS}
SELECT cluster_id, count(row_id) AS n_rows, count(DISTINCT user_id) AS n_users,
       avg(age_value) AS mean_age, any_value(top_country) AS top_country
FROM (SELECT DISTINCT cluster_id FROM cluster_centers) LEFT JOIN members USING (cluster_id)
LEFT JOIN (SELECT cluster_id, country AS top_country FROM members WHERE country IS NOT NULL
           GROUP BY cluster_id, country
           QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, country) = 1)
     USING (cluster_id)
GROUP BY cluster_id"""
