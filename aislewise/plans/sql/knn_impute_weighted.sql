WITH measures AS (
    SELECT customer_id, kids_home + teens_home AS children, number_complaints, distinct_stores_visited, typical_hour,
        lifetime_spend_vegetables,
        lifetime_spend_vegetables / nullif(coalesce(list_sum([*COLUMNS('^lifetime_spend_')]), 0) + 0.01, 0)
            AS vegetable_share
    FROM customer_info
    WHERE NOT coalesce(contains(customer_name, 'Fishy'), false)
),
cells AS (
    SELECT *, avg(value) OVER (PARTITION BY column_name) AS mean
    FROM measures UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (customer_id))))
),
gaps AS (SELECT customer_id, column_name FROM cells WHERE value IS NULL),
distances AS (
    SELECT own.customer_id, other.customer_id AS donor_id,
        sqrt(avg((own.value - other.value) ^ 2)) AS distance
    FROM cells AS own JOIN cells AS other USING (column_name)
    WHERE own.customer_id IN (SELECT customer_id FROM gaps) AND own.value IS NOT NULL AND other.value IS NOT NULL
    GROUP BY ALL
),
donors AS (
    SELECT distances.*, gaps.column_name, cells.value
    FROM gaps
    JOIN distances USING (customer_id)
    JOIN cells ON cells.customer_id = donor_id AND cells.column_name = gaps.column_name
    WHERE cells.value IS NOT NULL
),
nearest AS (
    FROM donors QUALIFY row_number() OVER (PARTITION BY customer_id, column_name ORDER BY distance, donor_id) <= 4
),
estimates AS (
    SELECT customer_id, column_name,
        coalesce(avg(value) FILTER (distance = 0), sum(value / nullif(distance, 0)) / sum(1 / nullif(distance, 0)))
            AS estimate
    FROM nearest
    GROUP BY ALL
)
SELECT customer_id, column_name, coalesce(estimate, mean) AS imputed_value
FROM cells LEFT JOIN estimates USING (customer_id, column_name)
WHERE value IS NULL
