WITH labels AS (
    FROM (SELECT customer_id, segment, prior_cluster::VARCHAR AS prior_cluster FROM customer_segments)
    UNPIVOT (label FOR labeling IN (segment, prior_cluster))
),
cells AS (FROM customer_features UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (customer_id))))),
offsets AS (
    SELECT labeling, customer_id, label,
        value - avg(value) OVER (PARTITION BY labeling, feature) AS from_all,
        value - avg(value) OVER (PARTITION BY labeling, feature, label) AS from_group
    FROM cells JOIN labels USING (customer_id)
)
SELECT labeling, count(DISTINCT customer_id) AS customers, count(DISTINCT label) AS group_count,
    coalesce(sum(from_all ^ 2), 0) AS total_ss, coalesce(sum(from_group ^ 2), 0) AS within_ss,
    1 - within_ss / nullif(total_ss, 0) AS r_squared
FROM (VALUES ('segment'), ('prior_cluster')) AS labelings(labeling) LEFT JOIN offsets USING (labeling)
GROUP BY labeling
