WITH used AS (
    SELECT 'whole_row' AS column_set, * FROM customer_info WHERE COLUMNS(*) IS NOT NULL
    UNION ALL BY NAME
    SELECT 'family' AS column_set, customer_id, customer_gender, kids_home, teens_home
    FROM customer_info
    WHERE customer_gender IS NOT NULL AND kids_home IS NOT NULL AND teens_home IS NOT NULL
), counts AS (
    SELECT min(customer_id) AS first_customer_id, count(*) AS customers, * EXCLUDE (customer_id) FROM used GROUP BY ALL
)
SELECT column_set, first_customer_id, customers,
       customers / sum(customers) OVER (PARTITION BY column_set) AS share,
       row_number() OVER (PARTITION BY column_set ORDER BY customers DESC, first_customer_id) AS count_rank,
       * EXCLUDE (column_set, first_customer_id, customers)
FROM counts
