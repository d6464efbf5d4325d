WITH angles AS (
    SELECT segment, CASE WHEN hour_sin = 0 AND hour_cos = 0 THEN 0
        ELSE atan2(least(greatest(hour_sin, -3), 3), least(greatest(hour_cos, -3), 3)) * 24 / (2 * pi()) END AS hours
    FROM customer_features JOIN customer_segments USING (customer_id)
    WHERE segment IS NOT NULL
)
SELECT segment, round_even(if(hours < 0, hours + 24, hours), 0)::INT % 24 AS typical_hour, count(*) AS customers,
    customers / sum(customers) OVER (PARTITION BY segment) AS share
FROM angles
GROUP BY segment, typical_hour
