WITH cells AS (
    SELECT customer_id, column_name, value,
        list_position(['videogames', 'electronics', 'meat', 'fish'], column_name[16:]) AS place,
        min(value) OVER (PARTITION BY column_name) AS low, max(value) OVER (PARTITION BY column_name) AS high,
        if(low = high, 25, least(floor(50 * (value - low) / (high - low)), 49))::INT AS bin_no
    FROM (FROM customer_info WHERE NOT coalesce(contains(customer_name, 'Fishy'), false))
        UNPIVOT (value FOR column_name IN (COLUMNS('_(videogames|electronics|meat|fish)$')))
)
SELECT x.column_name AS column_x, y.column_name AS column_y, x.bin_no AS bin_x, y.bin_no AS bin_y,
    count(*) AS customers, avg(x.value) AS mean_x, avg(y.value) AS mean_y
FROM cells AS x JOIN cells AS y ON x.customer_id = y.customer_id AND x.place < y.place
GROUP BY ALL
