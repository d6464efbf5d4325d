WITH members AS (
    SELECT features.*, segment
    FROM customer_features AS features JOIN customer_segments USING (customer_id)
    WHERE segment IS NOT NULL
)
SELECT segment, count(*) AS cluster_size, 100 * count(*) / sum(count(*)) OVER () AS cluster_percentage,
    avg(COLUMNS(* EXCLUDE (customer_id, segment)))
FROM members
GROUP BY segment
