WITH RECURSIVE baskets AS MATERIALIZED (
    SELECT row_number() OVER () AS basket, segment,
        row_number() OVER (PARTITION BY segment ORDER BY purchased_at, invoice_id, list_of_goods NULLS FIRST)
            <= count(*) OVER (PARTITION BY segment) * 4 // 5 AS is_train,
        list_distinct([
            name[2:-2] FOR name IN regexp_extract_all(coalesce(list_of_goods, ''), '''[^'']*''|"[^"]*"')
        ]) AS items
    FROM customer_basket JOIN customer_segments USING (customer_id)
    WHERE segment IS NOT NULL
),
held AS MATERIALIZED (
    FROM (
        SELECT segment, is_train, basket, count(*) OVER (PARTITION BY segment, is_train) AS total,
            if(is_train, 0.02, 0.05) AS least_support, unnest(items) AS item
        FROM baskets
    )
    QUALIFY count(*) OVER (PARTITION BY segment, is_train, item) / total >= least_support
),
grown AS (
    SELECT segment, is_train, basket, total, least_support, [item] AS itemset FROM held
    UNION ALL
    FROM (
        SELECT grown.* REPLACE (list_append(itemset, item) AS itemset)
        FROM grown JOIN held ON held.basket = grown.basket AND item > itemset[-1]
    )
    QUALIFY count(*) OVER (PARTITION BY segment, is_train, itemset) / total >= least_support
),
itemsets AS (SELECT segment, is_train, itemset, total, count(*) AS hits FROM grown GROUP BY ALL),
rules AS (
    SELECT whole.segment, whole.is_train, cause.itemset AS antecedent, effect.itemset AS consequent,
        cause.hits / whole.total AS antecedent_support, effect.hits / whole.total AS consequent_support,
        whole.hits / whole.total AS support, whole.hits / cause.hits AS confidence,
        whole.hits * whole.total / (cause.hits * effect.hits) AS lift
    FROM itemsets AS whole
    JOIN itemsets AS cause ON cause.segment = whole.segment AND cause.is_train = whole.is_train
        AND list_has_all(whole.itemset, cause.itemset)
    JOIN itemsets AS effect ON effect.segment = whole.segment AND effect.is_train = whole.is_train
        AND effect.itemset = [item FOR item IN whole.itemset IF item NOT IN cause.itemset]
),
lifts AS (
    SELECT segment, max(lift) FILTER (is_train) AS train_lift, max(lift) FILTER (NOT is_train) AS test_lift
    FROM rules
    WHERE confidence >= 0.2
    GROUP BY segment, antecedent, consequent
),
sizes AS (
    SELECT segment, count(*) FILTER (is_train) AS train_baskets, count(*) FILTER (NOT is_train) AS test_baskets
    FROM baskets
    GROUP BY segment
)
SELECT sizes.*, count(train_lift) AS train_rules, count(test_lift) AS test_rules,
    count(train_lift + test_lift) AS shared_rules,
    avg(abs(train_lift - test_lift) / train_lift) AS mean_lift_difference
FROM sizes LEFT JOIN lifts USING (segment)
GROUP BY ALL
