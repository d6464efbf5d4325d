WITH cells AS (
    SELECT customer_id, column_name, bad_value,
        CASE
            WHEN bad_value < 0 AND column_name <> 'year_first_transaction' THEN 'low'
            WHEN bad_value > 1 AND column_name = 'percentage_of_products_bought_promotion' THEN 'high'
            WHEN bad_value > 24 AND column_name = 'typical_hour' THEN 'high'
            WHEN bad_value > 2025 AND column_name = 'year_first_transaction' THEN 'high'
        END AS side
    FROM customer_info UNPIVOT (
        bad_value FOR column_name IN (COLUMNS('_home$|complaints|stores|hour|^lifetime_|promotion|^year_'))
    )
)
SELECT *, 100 * count(*) OVER (PARTITION BY column_name) / (SELECT count(*) FROM customer_info) AS column_percent
FROM cells
WHERE side IS NOT NULL
