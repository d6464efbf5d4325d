WITH RECURSIVE baskets AS MATERIALIZED (
    SELECT row_number() OVER () AS basket,
        list_distinct([
            name[2:-2] FOR name IN regexp_extract_all(coalesce(list_of_goods, ''), '''[^'']*''|"[^"]*"')
        ]) AS items
    FROM customer_basket
),
held AS MATERIALIZED (
    FROM (
        SELECT basket, count(*) OVER () AS total,
            0.02 AS least_support, unnest(items) AS item
        FROM baskets
    )
    QUALIFY count(*) OVER (PARTITION BY item) / total >= least_support
),
grown AS (
    SELECT basket, total, least_support, [item] AS itemset FROM held
    UNION ALL
    FROM (
        SELECT grown.* REPLACE (list_append(itemset, item) AS itemset)
        FROM grown JOIN held ON held.basket = grown.basket AND item > itemset[-1]
    )
    QUALIFY count(*) OVER (PARTITION BY itemset) / total >= least_support
),
itemsets AS (SELECT itemset, total, count(*) AS hits FROM grown GROUP BY ALL),
rules AS (
    SELECT cause.itemset AS antecedent, effect.itemset AS consequent,
        cause.hits / whole.total AS antecedent_support, effect.hits / whole.total AS consequent_support,
        whole.hits / whole.total AS support, whole.hits / cause.hits AS confidence,
        whole.hits * whole.total / (cause.hits * effect.hits) AS lift
    FROM itemsets AS whole
    JOIN itemsets AS cause ON list_has_all(whole.itemset, cause.itemset)
    JOIN itemsets AS effect ON effect.itemset = [item FOR item IN whole.itemset IF item NOT IN cause.itemset]
)
SELECT *, support - antecedent_support * consequent_support AS leverage,
    if(confidence = 1, 'Infinity'::DOUBLE, (1 - consequent_support) / (1 - confidence)) AS conviction,
    coalesce(leverage / nullif(
        greatest(support * (1 - antecedent_support), antecedent_support * (consequent_support - support)), 0
    ), 0) AS zhang
FROM rules
WHERE confidence >= 0.2
