WITH centroids AS (
    SELECT segment, [*COLUMNS(* EXCLUDE (segment))] AS centroid
    FROM (
        SELECT segment, avg(COLUMNS(* EXCLUDE (customer_id, segment, prior_cluster)))
        FROM customer_features JOIN customer_segments USING (customer_id)
        WHERE segment IS NOT NULL
        GROUP BY segment
    )
),
candidates AS (
    SELECT customer_id, [*COLUMNS(* EXCLUDE (customer_id))] AS point
    FROM (FROM customer_features UNION FROM held_out_features ANTI JOIN customer_features USING (customer_id))
    WHERE customer_id NOT IN (SELECT customer_id FROM customer_segments WHERE segment IS NOT NULL)
),
complete AS MATERIALIZED (FROM candidates WHERE list_count(point) = len(point)),
assigned AS (
    SELECT customer_id, segment, list_distance(point, centroid) AS distance
    FROM complete, centroids
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY distance, segment) = 1
)
SELECT customer_id, coalesce(assigned.segment, stored.segment) AS segment,
    CASE WHEN distance IS NULL THEN 'kept' WHEN stored.customer_id IS NULL THEN 'inserted' ELSE 'updated' END AS change,
    distance
FROM customer_segments AS stored FULL JOIN assigned USING (customer_id)
