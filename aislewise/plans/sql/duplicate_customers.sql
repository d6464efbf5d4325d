SELECT customer_id, min(customer_id) OVER person AS first_customer_id, count(*) OVER person AS group_size,
    row_number() OVER (person ORDER BY customer_id) AS occurrence,
    row_number() OVER (PARTITION BY content ORDER BY customer_id) > 1 AS exact_copy
FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (customer_id))) AS content FROM customer_info)
WINDOW person AS (PARTITION BY customer_name, customer_birthdate)
QUALIFY group_size > 1
