WITH RECURSIVE points AS (SELECT customer_id, [*COLUMNS(* EXCLUDE (customer_id))] AS point FROM customer_features),
pairs AS MATERIALIZED (
    SELECT own.customer_id, other.customer_id AS neighbour
    FROM points AS own JOIN points AS other ON list_distance(own.point, other.point) <= 1.5
),
cores AS (SELECT customer_id FROM pairs GROUP BY customer_id HAVING count(*) >= 10),
links AS MATERIALIZED (FROM pairs WHERE customer_id IN (FROM cores) AND neighbour IN (FROM cores)),
reached(origin, core) AS (
    SELECT customer_id, customer_id FROM links GROUP BY customer_id HAVING customer_id = min(neighbour)
    UNION
    SELECT origin, neighbour FROM reached JOIN links ON customer_id = core
),
numbered AS (SELECT core, dense_rank() OVER (ORDER BY min(origin)) - 1 AS cluster_no FROM reached GROUP BY core)
SELECT customer_id,
    CASE WHEN count(*) >= 10 THEN 'core' WHEN count(core) > 0 THEN 'border' ELSE 'noise' END AS point_kind,
    coalesce(min(cluster_no), -1)::INT AS cluster_no
FROM pairs LEFT JOIN numbered ON core = neighbour
GROUP BY customer_id
