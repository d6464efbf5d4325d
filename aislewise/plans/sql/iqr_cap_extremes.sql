WITH cells AS (
    SELECT customer_id, name, value,
        quantile_cont(value, 0.25) OVER (PARTITION BY name) AS q1,
        quantile_cont(value, 0.75) OVER (PARTITION BY name) AS q3
    FROM customer_info UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^lifetime_|stores')))
),
capped AS (
    SELECT *,
        CASE WHEN value IS NOT NULL THEN least(greatest(value, q1 - 3 * (q3 - q1)), q3 + 3 * (q3 - q1)) END AS kept
    FROM cells
)
SELECT customer_id,
    max(kept) FILTER (name = 'lifetime_spend_groceries') AS lifetime_spend_groceries,
    max(kept) FILTER (name = 'lifetime_spend_electronics') AS lifetime_spend_electronics,
    max(kept) FILTER (name = 'lifetime_spend_vegetables') AS lifetime_spend_vegetables,
    max(kept) FILTER (name = 'lifetime_spend_nonalcohol_drinks') AS lifetime_spend_nonalcohol_drinks,
    max(kept) FILTER (name = 'lifetime_spend_alcohol_drinks') AS lifetime_spend_alcohol_drinks,
    max(kept) FILTER (name = 'lifetime_spend_meat') AS lifetime_spend_meat,
    max(kept) FILTER (name = 'lifetime_spend_fish') AS lifetime_spend_fish,
    max(kept) FILTER (name = 'lifetime_spend_hygiene') AS lifetime_spend_hygiene,
    max(kept) FILTER (name = 'lifetime_spend_videogames') AS lifetime_spend_videogames,
    max(kept) FILTER (name = 'lifetime_spend_petfood') AS lifetime_spend_petfood,
    max(kept) FILTER (name = 'distinct_stores_visited') AS distinct_stores_visited,
    max(kept) FILTER (name = 'lifetime_total_distinct_products') AS lifetime_total_distinct_products,
    count(*) FILTER (kept <> value)::INT AS capped_count
FROM capped
GROUP BY customer_id
