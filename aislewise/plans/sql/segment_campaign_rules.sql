WITH RECURSIVE tiers AS (
    SELECT segment, 'strict' AS tier, strict_support AS threshold FROM segment_catalog
    UNION ALL
    SELECT segment, 'loose', loose_support FROM segment_catalog
),
trusted AS (FROM customer_basket QUALIFY count(*) OVER (PARTITION BY invoice_id) = 1),
baskets AS MATERIALIZED (
    SELECT row_number() OVER () AS basket, segment, tier, threshold,
        list_distinct([
            name[2:-2] FOR name IN regexp_extract_all(coalesce(list_of_goods, ''), '''[^'']*''|"[^"]*"')
        ]) AS items
    FROM trusted JOIN customer_segments USING (customer_id) JOIN tiers USING (segment)
),
held AS MATERIALIZED (
    FROM (
        SELECT segment, tier, basket, count(*) OVER (PARTITION BY segment, tier) AS total,
            threshold AS least_support, unnest(items) AS item
        FROM baskets
    )
    QUALIFY count(*) OVER (PARTITION BY segment, tier, item) / total >= least_support
),
grown AS (
    SELECT segment, tier, basket, total, least_support, [item] AS itemset FROM held
    UNION ALL
    FROM (
        SELECT grown.* REPLACE (list_append(itemset, item) AS itemset)
        FROM grown JOIN held ON held.basket = grown.basket AND item > itemset[-1]
    )
    QUALIFY count(*) OVER (PARTITION BY segment, tier, itemset) / total >= least_support
),
itemsets AS (SELECT segment, tier, itemset, total, count(*) AS hits FROM grown GROUP BY ALL),
rules AS (
    SELECT whole.segment, whole.tier, cause.itemset AS antecedent, effect.itemset AS consequent,
        cause.hits / whole.total AS antecedent_support, effect.hits / whole.total AS consequent_support,
        whole.hits / whole.total AS support, whole.hits / cause.hits AS confidence,
        whole.hits * whole.total / (cause.hits * effect.hits) AS lift
    FROM itemsets AS whole
    JOIN itemsets AS cause ON cause.segment = whole.segment AND cause.tier = whole.tier
        AND list_has_all(whole.itemset, cause.itemset)
    JOIN itemsets AS effect ON effect.segment = whole.segment AND effect.tier = whole.tier
        AND effect.itemset = [item FOR item IN whole.itemset IF item NOT IN cause.itemset]
)
SELECT segment, tier,
    row_number() OVER (PARTITION BY segment, tier ORDER BY lift DESC, antecedent, consequent)::INT AS rule_rank,
    antecedent, consequent, support, confidence, lift
FROM rules
WHERE confidence >= 0.5
QUALIFY rule_rank <= 10
