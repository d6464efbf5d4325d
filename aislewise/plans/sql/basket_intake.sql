WITH baskets AS (
    SELECT *,
        list_distinct([
            name[2:-2] FOR name IN regexp_extract_all(coalesce(list_of_goods, ''), '''[^'']*''|"[^"]*"')
        ]) AS names
    FROM customer_basket
    QUALIFY count(*) OVER (PARTITION BY invoice_id) = 1
)
SELECT invoice_id, customer_id, purchased_at, list_sort(names) AS items, len(names)::INT AS item_count FROM baskets
