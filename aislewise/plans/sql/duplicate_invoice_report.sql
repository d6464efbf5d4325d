SELECT invoice_id, count(*) AS row_count, count(DISTINCT (customer_id, list_of_goods, purchased_at)) AS distinct_rows,
    count(DISTINCT customer_id) AS customers,
    min(purchased_at) AS first_purchased_at, max(purchased_at) AS last_purchased_at,
    CASE WHEN distinct_rows = 1 THEN 'resent' WHEN customers > 1 THEN 'contested' ELSE 'altered' END AS kind
FROM customer_basket
GROUP BY invoice_id
HAVING count(*) > 1
