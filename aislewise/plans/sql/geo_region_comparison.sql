WITH located AS (
    SELECT *,
        CASE WHEN abs(latitude) <= 90 AND abs(longitude) <= 180 THEN 2 * 6371.0088 * asin(sqrt(least(1,
            sin(radians(latitude - 44.5) / 2) ^ 2
            + cos(radians(44.5)) * cos(radians(latitude)) * sin(radians(longitude + 30.2) / 2) ^ 2))) END AS distance_km
    FROM customer_info
)
SELECT if(distance_km < 20, 'inside', 'outside') AS area, column_name, count(*) AS customers,
    avg(coalesce(contains(customer_name, 'Fishy'), false)::INT) AS trade_share,
    count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, median(value) AS median_value, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM located UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (COLUMNS('_home$|complaints|stores|hour|^lifetime_|promotion'))
)
GROUP BY ALL
