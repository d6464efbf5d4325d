WITH cells AS (
    SELECT column_name, value
    FROM customer_info UNPIVOT (
        value FOR column_name IN (COLUMNS('_home$|complaints|stores|hour|^lifetime_|promotion|^year_|itude$'))
    )
),
ranges AS (
    SELECT column_name, if(min(value) = max(value), 0.5, 0) AS margin,
        min(value) - margin AS low, max(value) + margin AS high
    FROM cells
    GROUP BY column_name
),
binned AS (
    SELECT column_name, value, least(floor(10 * (value - low) / (high - low)), 9) AS bin_no
    FROM cells JOIN ranges USING (column_name)
)
SELECT column_name, bin_no::INT AS bin_no, low + (high - low) * bin_no / 10 AS bin_low,
    low + (high - low) * (bin_no + 1) / 10 AS bin_high, count(value) AS customers
FROM (SELECT *, unnest(range(10)) AS bin_no FROM ranges) LEFT JOIN binned USING (column_name, bin_no)
GROUP BY ALL
