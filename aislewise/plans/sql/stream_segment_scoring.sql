WITH centroids AS (
    SELECT segment, [*COLUMNS(* EXCLUDE (segment))] AS centroid
    FROM (
        SELECT segment, avg(COLUMNS(* EXCLUDE (customer_id, segment, prior_cluster)))
        FROM customer_features JOIN customer_segments USING (customer_id)
        WHERE segment IS NOT NULL
        GROUP BY segment
    )
),
arrivals AS (SELECT DISTINCT customer_id, [*COLUMNS(* EXCLUDE (customer_id))] AS point FROM held_out_features),
complete AS MATERIALIZED (FROM arrivals WHERE list_count(point) = len(point)),
scored AS (
    SELECT customer_id, segment, list_distance(point, centroid) AS distance
    FROM complete, centroids
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY distance, segment) = 1
)
SELECT customer_id, if(distance IS NULL, 'incomplete', 'scored') AS status, segment, distance, recommended_action
FROM arrivals LEFT JOIN scored USING (customer_id) LEFT JOIN segment_catalog USING (segment)
