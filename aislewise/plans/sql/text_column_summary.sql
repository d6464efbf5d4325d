-- The blank row keeps every column in the result when the table is empty.
WITH padded AS (FROM customer_info UNION ALL BY NAME SELECT NULL::BIGINT AS customer_id),
counts AS (
    SELECT column_name, value, count(value) AS hits
    FROM padded UNPIVOT INCLUDE NULLS (value FOR column_name IN (customer_name, customer_gender, customer_birthdate))
    GROUP BY ALL
)
SELECT column_name, sum(hits)::BIGINT AS value_count, count(value) AS distinct_count,
    first(value ORDER BY hits DESC, value) AS top_value, max(hits) AS top_count
FROM counts
GROUP BY column_name
