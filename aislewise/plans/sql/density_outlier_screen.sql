WITH households AS (FROM customer_info WHERE NOT coalesce(contains(customer_name, 'Fishy'), false)),
points AS (
    SELECT customer_id, [coalesce(value, 0) FOR value IN raw] AS point
    FROM (SELECT customer_id, [*COLUMNS('_home$|complaints|stores|hour|^lifetime_|promotion')] AS raw FROM households)
    WHERE list_count(raw) = len(raw)
),
pairs AS (
    SELECT own.customer_id, other.customer_id AS neighbour
    FROM points AS own JOIN points AS other ON list_distance(own.point, other.point) <= 1500
),
cores AS (SELECT customer_id FROM pairs GROUP BY customer_id HAVING count(*) >= 34)
SELECT customer_id,
    CASE
        WHEN customer_id NOT IN (SELECT customer_id FROM points) THEN 'incomplete'
        WHEN customer_id IN (FROM cores) THEN 'core'
        WHEN customer_id IN (SELECT customer_id FROM pairs WHERE neighbour IN (FROM cores)) THEN 'border'
        ELSE 'outlier'
    END AS status
FROM households
