WITH baskets AS (
    SELECT row_number() OVER () AS basket, customer_id, segment,
        list_distinct([
            name[2:-2] FOR name IN regexp_extract_all(coalesce(list_of_goods, ''), '''[^'']*''|"[^"]*"')
        ]) AS items
    FROM customer_basket JOIN customer_segments USING (customer_id)
    WHERE segment IS NOT NULL
),
held AS (
    SELECT segment, count(*) OVER (PARTITION BY segment) AS total, count(*) OVER () AS grand_total,
        unnest(items) AS item
    FROM baskets
),
counts AS (
    SELECT *, count(*) AS hits, sum(count(*)) OVER (PARTITION BY item) AS all_hits
    FROM held
    GROUP BY segment, total, grand_total, item
)
SELECT segment, row_number() OVER (PARTITION BY segment ORDER BY hits / all_hits DESC, item)::INT AS item_rank, item,
    hits / total AS segment_support, all_hits / grand_total AS overall_support,
    segment_support / overall_support AS affinity
FROM counts
WHERE hits / total >= 0.05
QUALIFY item_rank <= 10
