WITH known AS (
    SELECT *, (SELECT list_sort(list_distinct(list(customer_gender))) FROM customer_info) AS genders FROM customer_info
)
SELECT customer_id,
    (list_position(genders, customer_gender) - 1)::INT AS gender_index,
    [(gender IS NOT DISTINCT FROM customer_gender)::INT FOR gender IN genders] AS gender_dummies,
    (kids_home <> 0)::INT AS has_kids,
    (teens_home <> 0)::INT AS has_teens
FROM known
