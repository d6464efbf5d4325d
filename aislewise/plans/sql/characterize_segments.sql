WITH members AS (
    SELECT customer_info.*, segment
    FROM customer_info JOIN customer_segments USING (customer_id)
    WHERE segment IS NOT NULL
)
SELECT segment, column_name, count(*) AS customers, count(value) AS value_count,
    avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM members UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (COLUMNS('_home$|complaints|stores|hour|^lifetime_|promotion|^year_|itude$'))
)
GROUP BY ALL
