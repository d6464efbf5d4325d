WITH baskets AS (
    SELECT make_timestamp(epoch_us(purchased_at))::DATE AS purchase_day,
        count(*) OVER (PARTITION BY invoice_id) = 1 AS is_single,
        list_distinct([
            name[2:-2] FOR name IN regexp_extract_all(coalesce(list_of_goods, ''), '''[^'']*''|"[^"]*"')
        ]) AS items
    FROM customer_basket
)
SELECT purchase_day, count(*) FILTER (is_single) AS accepted, count(*) FILTER (NOT is_single) AS rejected,
    sum(if(is_single, len(items), 0))::BIGINT AS accepted_items
FROM baskets
GROUP BY purchase_day
