WITH households AS (FROM customer_info WHERE NOT coalesce(contains(customer_name, 'Fishy'), false)),
points AS (
    SELECT customer_id, [coalesce(value, 0) FOR value IN raw] AS point
    FROM (SELECT customer_id, [*COLUMNS('_home$|complaints|stores|hour|^lifetime_|promotion')] AS raw FROM households)
    WHERE list_count(raw) = len(raw)
),
fourth AS (
    SELECT own.customer_id, min(list_distance(own.point, other.point), 4)[4] AS k_distance
    FROM points AS own, points AS other
    GROUP BY own.customer_id
)
SELECT *, row_number() OVER (ORDER BY k_distance, customer_id) AS curve_position
FROM fourth
WHERE k_distance IS NOT NULL
