WITH split AS (
    SELECT line_id, exported_at,
        CASE WHEN regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN [
            nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM customer_csv_lines
),
judged AS (
    SELECT line_id, exported_at, CASE WHEN len(fields) IN (25, 26) THEN fields[-25:] END AS record,
        CASE
            WHEN record IS NULL THEN 'bad_shape'
            WHEN record[1] = 'customer_id' THEN 'header'
            WHEN regexp_full_match(record[1], '-?[0-9]+') AND try_cast(record[1] AS BIGINT) IS NOT NULL THEN 'ok'
            ELSE 'bad_id'
        END AS status
    FROM split
),
typed AS (
    SELECT line_id, exported_at, status, CASE WHEN status = 'ok' THEN record END AS texts, [
        CASE WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END
        FOR field IN texts
    ] AS numbers
    FROM judged
),
records AS (
    SELECT line_id, exported_at, status,
        texts[1]::BIGINT AS customer_id,
        texts[2] AS customer_name,
        texts[3] AS customer_gender,
        texts[4] AS customer_birthdate,
        numbers[5] AS kids_home,
        numbers[6] AS teens_home,
        numbers[7] AS number_complaints,
        numbers[8] AS distinct_stores_visited,
        numbers[9] AS lifetime_spend_groceries,
        numbers[10] AS lifetime_spend_electronics,
        numbers[11] AS typical_hour,
        numbers[12] AS lifetime_spend_vegetables,
        numbers[13] AS lifetime_spend_nonalcohol_drinks,
        numbers[14] AS lifetime_spend_alcohol_drinks,
        numbers[15] AS lifetime_spend_meat,
        numbers[16] AS lifetime_spend_fish,
        numbers[17] AS lifetime_spend_hygiene,
        numbers[18] AS lifetime_spend_videogames,
        numbers[19] AS lifetime_spend_petfood,
        numbers[20] AS lifetime_total_distinct_products,
        numbers[21] AS percentage_of_products_bought_promotion,
        numbers[22] AS year_first_transaction,
        numbers[23] AS loyalty_card_number,
        numbers[24] AS latitude,
        numbers[25] AS longitude
    FROM typed
)
SELECT * EXCLUDE (exported_at) FROM records
