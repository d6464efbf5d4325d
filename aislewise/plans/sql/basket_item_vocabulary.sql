WITH baskets AS MATERIALIZED (SELECT row_number() OVER () AS basket, list_of_goods AS text FROM customer_basket),
readings AS (
    SELECT basket,
        [name[2:-2] FOR name IN regexp_extract_all(text, '''[^'']*''|"[^"]*"')] AS quoted,
        string_split(translate(text, ' ''[]', ''), ',') AS squeezed,
        [trim(piece, ' ' || chr(9) || chr(13) || chr(10)) FOR piece IN string_split(text[2:-2], ',')] AS split
    FROM baskets
),
mentioned AS (
    SELECT basket, parser, unnest(items) AS item FROM readings UNPIVOT (items FOR parser IN (quoted, squeezed, split))
)
SELECT parser, item, count(DISTINCT basket) AS baskets, count(*) AS mentions FROM mentioned GROUP BY ALL
