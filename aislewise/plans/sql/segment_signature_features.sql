WITH members AS (
    SELECT segment, customer_features.* EXCLUDE (customer_id)
    FROM customer_features JOIN customer_segments USING (customer_id)
    WHERE segment IS NOT NULL
),
cells AS (FROM members UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (segment))))),
overall AS (
    SELECT feature, avg(value) AS overall_mean, stddev_pop(value) AS deviation
    FROM cells
    GROUP BY feature
    HAVING min(value) < max(value)
),
scored AS (
    SELECT segment, feature, segment_mean, overall_mean, (segment_mean - overall_mean) / deviation AS z_score
    FROM (SELECT segment, feature, avg(value) AS segment_mean FROM cells GROUP BY ALL) JOIN overall USING (feature)
)
SELECT segment,
    row_number() OVER (PARTITION BY segment ORDER BY round(abs(z_score), 9) DESC, feature)::INT AS feature_rank,
    feature, segment_mean, overall_mean, z_score
FROM scored
QUALIFY feature_rank <= 3
