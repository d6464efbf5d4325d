-- The blank row keeps every column in the result when the table is empty.
WITH padded AS (FROM customer_info UNION ALL BY NAME SELECT NULL::BIGINT AS customer_id),
positions AS (SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE customer_info)),
cells AS (
    SELECT customer_id, column_name, place, value
    FROM padded UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS('_home$|complaints|stores|hour|distinct_products|^year_'))
    ) JOIN positions USING (column_name)
),
combinations AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.value AS x, b.value AS y,
        count(a.value + b.value) AS customers
    FROM cells AS a JOIN cells AS b ON a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.place < b.place
    GROUP BY ALL
),
orders AS (
    SELECT column_a, column_b,
        coalesce(sum(one.customers) FILTER (one.x = other.x AND one.y = other.y), 0) AS pair_count,
        coalesce(sum(one.customers * other.customers) FILTER (one.x < other.x AND one.y < other.y), 0) AS concordant,
        coalesce(sum(one.customers * other.customers) FILTER (one.x < other.x AND one.y > other.y), 0) AS discordant,
        sum(one.customers * other.customers) FILTER (one.x < other.x) AS untied_x,
        sum(one.customers * other.customers) FILTER (one.y < other.y) AS untied_y
    FROM combinations AS one JOIN combinations AS other USING (column_a, column_b)
    GROUP BY ALL
)
SELECT column_a, column_b, pair_count::BIGINT AS pair_count, concordant::BIGINT AS concordant,
    discordant::BIGINT AS discordant, (concordant - discordant) / nullif(sqrt(untied_x * untied_y), 0) AS tau_b
FROM orders
