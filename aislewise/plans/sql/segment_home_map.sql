SELECT floor(latitude * 100) / 100 AS south, floor(longitude * 100) / 100 AS west, segment, count(*) AS customers,
    count(*) FILTER (contains(customer_name, 'Fishy')) AS trade_buyers,
    customers / sum(customers) OVER (PARTITION BY south, west) AS cell_share
FROM customer_info LEFT JOIN customer_segments USING (customer_id)
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY south, west, segment
