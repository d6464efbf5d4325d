WITH positions AS (SELECT column_name AS feature, row_number() OVER () AS place FROM (DESCRIBE customer_features)),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b
    FROM positions AS a JOIN positions AS b ON a.place < b.place AND a.feature <> 'customer_id'
),
ranks AS (
    SELECT customer_id, feature,
        rank() OVER (PARTITION BY feature ORDER BY value)
            + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS rank
    FROM customer_features UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (customer_id))))
),
correlations AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, nullif(corr(a.rank, b.rank), 'NaN') AS correlation
    FROM ranks AS a JOIN ranks AS b USING (customer_id)
    GROUP BY ALL
)
FROM pairs LEFT JOIN correlations USING (feature_a, feature_b)
