WITH everyone AS (
    SELECT customer_id FROM customer_info
    UNION SELECT customer_id FROM customer_segments
    UNION SELECT customer_id FROM wholesale_customers
)
SELECT customer_id,
    if(near_wholesaler = 1, 'Wholesale', coalesce(segment_catalog.segment, prior_cluster::VARCHAR)) AS label,
    CASE
        WHEN customer_info.customer_id IS NULL THEN 'unknown'
        WHEN customer_segments.customer_id IS NULL AND wholesale_customers.customer_id IS NULL THEN 'missing'
        ELSE 'ok'
    END AS status
FROM everyone
LEFT JOIN customer_info USING (customer_id)
LEFT JOIN customer_segments USING (customer_id)
LEFT JOIN wholesale_customers USING (customer_id)
LEFT JOIN segment_catalog ON cluster_no = prior_cluster
