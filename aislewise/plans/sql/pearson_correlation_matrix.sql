-- The blank row keeps every column in the result when the table is empty.
WITH padded AS (FROM customer_info UNION ALL BY NAME SELECT NULL::BIGINT AS customer_id),
positions AS (SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE customer_info)),
cells AS (
    SELECT customer_id, column_name, place, value
    FROM padded UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS('_home$|complaints|stores|hour|^lifetime_|promotion|^year_|itude$'))
    ) JOIN positions USING (column_name)
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS pair_count,
    nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM cells AS a JOIN cells AS b ON a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.place < b.place
GROUP BY ALL
