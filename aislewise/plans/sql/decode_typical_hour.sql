WITH angles AS (
    SELECT customer_id, CASE WHEN hour_sin = 0 AND hour_cos = 0 THEN 0
        ELSE atan2(least(greatest(hour_sin, -3), 3), least(greatest(hour_cos, -3), 3)) * 24 / (2 * pi()) END AS hours
    FROM customer_features
)
SELECT customer_id, if(hours < 0, (hours + 24) % 24, hours) AS exact_hour,
    round_even(exact_hour, 0)::INT AS typical_hour
FROM angles
