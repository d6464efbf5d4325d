WITH points AS (SELECT customer_id, [*COLUMNS(* EXCLUDE (customer_id))] AS point FROM customer_features),
pairs AS (
    SELECT own.customer_id, other.customer_id AS neighbour_id, list_distance(own.point, other.point) AS distance
    FROM points AS own JOIN points AS other ON own.customer_id <> other.customer_id
)
SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY distance, neighbour_id)::INT AS neighbour_rank,
    neighbour_id, distance
FROM pairs
QUALIFY neighbour_rank <= 5
