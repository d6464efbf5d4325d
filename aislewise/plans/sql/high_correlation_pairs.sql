WITH positions AS (SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE customer_info)),
customers AS (
    SELECT *, CASE WHEN contains(customer_name, 'Fishy') THEN 'trade' ELSE 'household' END AS cohort,
        coalesce(list_sum([*COLUMNS('^lifetime_spend_')]), 0) AS total_spend
    FROM customer_info
),
cells AS (
    SELECT customer_id, cohort, column_name, coalesce(place, 99) AS place, value
    FROM customers UNPIVOT (
        value FOR column_name IN (COLUMNS('_home$|complaints|stores|hour|^lifetime_|^year_|itude$|total_spend'))
    ) LEFT JOIN positions USING (column_name)
)
SELECT a.cohort, a.column_name AS column_a, b.column_name AS column_b,
    nullif(corr(a.value, b.value), 'NaN') AS correlation, if(correlation > 0, 'positive', 'negative') AS direction
FROM cells AS a JOIN cells AS b ON a.customer_id = b.customer_id AND a.place < b.place
GROUP BY a.cohort, a.column_name, b.column_name
HAVING abs(correlation) >= 0.7
