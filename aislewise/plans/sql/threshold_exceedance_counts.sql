WITH limits(column_name, threshold) AS (
    VALUES
        ('distinct_stores_visited', 7),
        ('kids_home', 8),
        ('teens_home', 5),
        ('number_complaints', 6),
        ('customer_tenure', 25),
        ('lifetime_spend_groceries', 26000),
        ('lifetime_spend_electronics', 20000),
        ('lifetime_spend_vegetables', 1900),
        ('lifetime_spend_nonalcohol_drinks', 1800),
        ('lifetime_spend_alcohol_drinks', 4300),
        ('lifetime_spend_meat', 3200),
        ('lifetime_spend_fish', 5300),
        ('lifetime_spend_hygiene', 3300),
        ('lifetime_total_distinct_products', 3200),
        ('percentage_of_products_bought_promotion', 0.9)
),
households AS (
    SELECT 2025 - year_first_transaction AS customer_tenure,
        COLUMNS('_home$|complaints|stores|hour|^lifetime_|promotion')
    FROM customer_info
    WHERE NOT coalesce(contains(customer_name, 'Fishy'), false)
),
cells AS (FROM households UNPIVOT (value FOR column_name IN (COLUMNS(*))))
SELECT column_name, threshold::DOUBLE AS threshold, count(*) FILTER (value > threshold) AS customers_above
FROM limits LEFT JOIN cells USING (column_name)
GROUP BY ALL
