WITH RECURSIVE baskets AS MATERIALIZED (
    SELECT row_number() OVER () AS basket, customer_id, segment,
        list_distinct([
            name[2:-2] FOR name IN regexp_extract_all(coalesce(list_of_goods, ''), '''[^'']*''|"[^"]*"')
        ]) AS items
    FROM customer_basket JOIN customer_segments USING (customer_id)
    WHERE segment IS NOT NULL
),
held AS MATERIALIZED (
    FROM (
        SELECT segment, basket, count(*) OVER (PARTITION BY segment) AS total,
            0.05 AS least_support, unnest(items) AS item
        FROM baskets
    )
    QUALIFY count(*) OVER (PARTITION BY segment, item) / total >= least_support
),
grown AS (
    SELECT segment, basket, total, least_support, [item] AS itemset FROM held
    UNION ALL
    FROM (
        SELECT grown.* REPLACE (list_append(itemset, item) AS itemset)
        FROM grown JOIN held ON held.basket = grown.basket AND item > itemset[-1]
    )
    QUALIFY count(*) OVER (PARTITION BY segment, itemset) / total >= least_support
),
itemsets AS (SELECT segment, itemset, total, count(*) AS hits FROM grown GROUP BY ALL)
SELECT segment, itemset, len(itemset)::INT AS itemset_size, hits AS baskets, hits / total AS support FROM itemsets
