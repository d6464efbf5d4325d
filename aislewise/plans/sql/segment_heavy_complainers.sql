SELECT customer_id, segment, customer_name, number_complaints,
    count(*) OVER (PARTITION BY segment) AS segment_complainers
FROM customer_info JOIN customer_segments USING (customer_id)
WHERE segment IS NOT NULL AND number_complaints > 4
