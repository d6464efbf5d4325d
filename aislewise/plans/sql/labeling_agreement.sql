WITH used AS (FROM customer_segments WHERE segment IS NOT NULL AND prior_cluster IS NOT NULL),
grid AS (FROM (SELECT DISTINCT segment FROM used), (SELECT DISTINCT prior_cluster FROM used)),
counts AS (
    SELECT segment, prior_cluster, count(customer_id) AS customers
    FROM grid LEFT JOIN used USING (segment, prior_cluster)
    GROUP BY ALL
)
SELECT counts.segment, prior_cluster, coalesce(segment_catalog.segment, prior_cluster::VARCHAR) AS prior_name,
    customers, customers / sum(customers) OVER (PARTITION BY counts.segment) AS row_share
FROM counts LEFT JOIN segment_catalog ON cluster_no = prior_cluster
