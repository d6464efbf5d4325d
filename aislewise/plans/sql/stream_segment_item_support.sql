WITH baskets AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(purchased_at)))::DATE AS month_start, segment,
        list_distinct([
            name[2:-2] FOR name IN regexp_extract_all(coalesce(list_of_goods, ''), '''[^'']*''|"[^"]*"')
        ]) AS items
    FROM (SELECT DISTINCT * FROM customer_basket) JOIN customer_segments USING (customer_id)
    WHERE segment IS NOT NULL
),
held AS (
    SELECT month_start, segment, count(*) OVER (PARTITION BY month_start, segment) AS total, unnest(items) AS item
    FROM baskets
)
SELECT month_start, segment, item, count(*) AS baskets, total AS segment_baskets, count(*) / total AS support
FROM held
GROUP BY month_start, segment, item, total
