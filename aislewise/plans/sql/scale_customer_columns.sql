SELECT customer_id, column_name,
    (value - avg(value) OVER same) / coalesce(nullif(stddev_pop(value) OVER same, 0), 1) AS standard_value,
    (value - median(value) OVER same)
        / coalesce(nullif(quantile_cont(value, 0.75) OVER same - quantile_cont(value, 0.25) OVER same, 0), 1)
        AS robust_value,
    (value - min(value) OVER same) / coalesce(nullif(max(value) OVER same - min(value) OVER same, 0), 1) AS minmax_value
FROM customer_info UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (COLUMNS('_home$|complaints|stores|hour|^lifetime_|promotion|^year_|itude$'))
)
WINDOW same AS (PARTITION BY column_name)
UNION ALL
SELECT customer_id, 'has_loyalty_card', card, card, card
FROM (SELECT customer_id, (loyalty_card_number IS NOT NULL)::DOUBLE AS card FROM customer_info)
