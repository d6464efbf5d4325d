WITH members AS (SELECT *, if(contains(customer_name, 'Fishy'), 'trade', 'household') AS cohort FROM customer_info),
cells AS (
    SELECT cohort, column_name, value, quantile_cont(value, 0.25) OVER box AS q1,
        median(value) OVER box AS median_value, quantile_cont(value, 0.75) OVER box AS q3
    FROM members UNPIVOT (value FOR column_name IN (COLUMNS('_home$|complaints|stores|hour|^lifetime_|promotion')))
    WINDOW box AS (PARTITION BY cohort, column_name)
)
SELECT cohort, column_name, count(*) AS value_count, q1, median_value, q3,
    least(q1, min(value) FILTER (value >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
    greatest(q3, max(value) FILTER (value <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
    count(*) FILTER (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS fliers
FROM cells
GROUP BY cohort, column_name, q1, median_value, q3
