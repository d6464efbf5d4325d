SELECT 'head' AS side, row_number() OVER (ORDER BY customer_id)::INT AS place, *
FROM (FROM customer_info ORDER BY customer_id LIMIT 5)
UNION ALL
SELECT 'tail', row_number() OVER (ORDER BY customer_id)::INT, *
FROM (FROM customer_info ORDER BY customer_id DESC LIMIT 5)
