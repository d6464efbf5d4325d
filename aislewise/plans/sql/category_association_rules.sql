WITH RECURSIVE purchases AS MATERIALIZED (
    SELECT row_number() OVER () AS basket, customer_id, segment,
        list_distinct([
            name[2:-2] FOR name IN regexp_extract_all(coalesce(list_of_goods, ''), '''[^'']*''|"[^"]*"')
        ]) AS items
    FROM customer_basket JOIN customer_segments USING (customer_id)
    WHERE segment IS NOT NULL
),
baskets AS (
    SELECT basket, segment, list_distinct(list(category)) AS items
    FROM purchases
    LEFT JOIN (SELECT basket, unnest(items) AS product_name FROM purchases) USING (basket)
    LEFT JOIN product_mapping USING (product_name)
    GROUP BY ALL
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
itemsets AS (SELECT segment, itemset, total, count(*) AS hits FROM grown GROUP BY ALL),
rules AS (
    SELECT whole.segment, cause.itemset AS antecedent, effect.itemset AS consequent,
        cause.hits / whole.total AS antecedent_support, effect.hits / whole.total AS consequent_support,
        whole.hits / whole.total AS support, whole.hits / cause.hits AS confidence,
        whole.hits * whole.total / (cause.hits * effect.hits) AS lift
    FROM itemsets AS whole
    JOIN itemsets AS cause ON cause.segment = whole.segment
        AND list_has_all(whole.itemset, cause.itemset)
    JOIN itemsets AS effect ON effect.segment = whole.segment
        AND effect.itemset = [item FOR item IN whole.itemset IF item NOT IN cause.itemset]
)
SELECT segment,
    row_number() OVER (PARTITION BY segment ORDER BY lift DESC, antecedent, consequent)::INT AS rule_rank,
    antecedent, consequent, support, confidence, lift
FROM rules
WHERE confidence >= 0.1
QUALIFY rule_rank <= 10
