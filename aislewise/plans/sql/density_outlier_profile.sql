WITH households AS (
    SELECT *, [*COLUMNS(* EXCLUDE (customer_id))] AS raw
    FROM (
        SELECT customer_id, COLUMNS('_home$|complaints|stores|hour|^lifetime_|promotion')
        FROM customer_info
        WHERE NOT coalesce(contains(customer_name, 'Fishy'), false)
    )
),
points AS (SELECT *, [coalesce(value, 0) FOR value IN raw] AS point FROM households WHERE list_count(raw) = len(raw)),
pairs AS (
    SELECT own.customer_id, other.customer_id AS neighbour
    FROM points AS own JOIN points AS other ON list_distance(own.point, other.point) <= 1500
),
cores AS (SELECT customer_id FROM pairs GROUP BY customer_id HAVING count(*) >= 34),
cells AS (
    SELECT customer_id IN (SELECT customer_id FROM pairs WHERE neighbour IN (FROM cores)) AS usual, column_name, value
    FROM points UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (customer_id, raw, point))))
)
SELECT NOT usual AS is_outlier, column_name, count(*) AS customers,
    avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM cells
GROUP BY ALL
