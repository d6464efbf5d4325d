WITH baskets AS MATERIALIZED (
    SELECT row_number() OVER () AS basket, customer_id, segment,
        list_distinct([
            name[2:-2] FOR name IN regexp_extract_all(coalesce(list_of_goods, ''), '''[^'']*''|"[^"]*"')
        ]) AS items
    FROM customer_basket JOIN customer_segments USING (customer_id)
    WHERE segment IS NOT NULL
),
held AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY segment, item) AS hits
    FROM (SELECT * EXCLUDE (items), count(*) OVER (PARTITION BY segment) AS total, unnest(items) AS item FROM baskets)
    QUALIFY hits / total >= 0.02
),
rules AS (
    SELECT cause.segment, effect.item AS offered_item, cause.item AS trigger_item, count(*) / cause.hits AS confidence,
        count(*) * cause.total / (cause.hits * effect.hits) AS lift
    FROM held AS cause JOIN held AS effect ON cause.basket = effect.basket AND cause.item <> effect.item
    GROUP BY cause.segment, effect.item, cause.item, cause.hits, effect.hits, cause.total
    HAVING count(*) / cause.total >= 0.02 AND confidence >= 0.2 AND lift >= 1
),
owned AS (SELECT DISTINCT customer_id, segment, item FROM held),
applying AS (
    SELECT owned.customer_id, rules.*
    FROM owned JOIN rules ON rules.segment = owned.segment AND trigger_item = owned.item
    ANTI JOIN owned AS already ON already.customer_id = owned.customer_id AND already.item = offered_item
    QUALIFY row_number() OVER (PARTITION BY owned.customer_id, offered_item ORDER BY lift DESC, trigger_item) = 1
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY lift DESC, offered_item)::INT AS offer_rank,
    segment, offered_item, trigger_item, confidence, lift
FROM applying
QUALIFY offer_rank <= 3
