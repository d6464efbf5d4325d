WITH trusted AS (FROM customer_basket QUALIFY count(*) OVER (PARTITION BY invoice_id) = 1),
purchases AS (
    SELECT customer_id, segment, count(*) AS baskets
    FROM trusted LEFT JOIN customer_segments USING (customer_id)
    GROUP BY ALL
),
names(name) AS (SELECT segment FROM customer_segments UNION SELECT NULL)
SELECT coalesce(name, '(none)') AS segment, name IS NOT NULL AS labelled,
    (SELECT count(*) FROM customer_segments WHERE segment IS NOT DISTINCT FROM name) AS customers,
    count(customer_id) AS buyers, coalesce(sum(baskets), 0)::BIGINT AS baskets,
    coalesce(max(baskets) FILTER (customer_id IS NOT NULL), 0) AS top_buyer_baskets
FROM names LEFT JOIN purchases ON purchases.segment IS NOT DISTINCT FROM name
GROUP BY name
