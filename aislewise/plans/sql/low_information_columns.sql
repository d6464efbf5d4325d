WITH texts AS (
    SELECT CASE WHEN contains(customer_name, 'Fishy') THEN 'trade' ELSE 'household' END AS cohort,
        COLUMNS('^customer_')::VARCHAR,
        (COLUMNS('_home$|complaints|stores|hour|^lifetime_|promotion|^year_|card|itude$') + 0.0)::VARCHAR
    FROM customer_info
),
counts AS (
    SELECT cohort, column_name, value, count(*) AS hits, count(value) AS filled
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (cohort))))
    GROUP BY ALL
)
SELECT cohort, column_name, count(value) AS distinct_count, max(hits) / sum(hits) AS top_share,
    max(filled) / nullif(sum(filled), 0) AS top_share_filled,
    distinct_count <= 1 AS is_constant,
    top_share >= 0.99 AS is_semi_constant,
    distinct_count BETWEEN 1 AND 5 AND top_share_filled > 0.9 AS is_lopsided,
    (is_constant OR is_semi_constant OR is_lopsided)
        AND column_name NOT IN ('customer_id', 'loyalty_card_number') AS dropped
FROM counts
GROUP BY cohort, column_name
