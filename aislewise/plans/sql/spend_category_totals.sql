WITH totals AS (
    SELECT CASE WHEN contains(customer_name, 'Fishy') THEN 'trade' ELSE 'household' END AS cohort,
        replace(name, 'lifetime_spend_', '') AS category, coalesce(sum(spend), 0) AS total_spend
    FROM customer_info UNPIVOT INCLUDE NULLS (spend FOR name IN (COLUMNS('^lifetime_spend_')))
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY total_spend DESC, category)::INT AS spend_rank FROM totals
