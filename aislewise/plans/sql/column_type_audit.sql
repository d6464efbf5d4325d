WITH declared AS (
    SELECT column_name, row_number() OVER ()::INT AS ordinal,
        CASE column_type WHEN 'BIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'double' ELSE 'string' END AS kind
    FROM (DESCRIBE customer_info)
),
different AS (
    FROM (SELECT count(DISTINCT COLUMNS(*)) FROM customer_info) UNPIVOT (distinct_count FOR column_name IN (COLUMNS(*)))
),
numbers AS (
    SELECT column_name, bool_or(value < 0) AS negative, bool_and(value = floor(value)) AS whole
    FROM (SELECT COLUMNS(* EXCLUDE (customer_name, customer_gender, customer_birthdate))::DOUBLE FROM customer_info)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
)
SELECT declared.*, starts_with(column_name, 'lifetime_spend_') AS is_spend,
    (SELECT count(*) FROM customer_info) AS row_count, distinct_count, distinct_count = 2 AS is_binary,
    CASE WHEN kind <> 'string' THEN coalesce(negative, false) END AS has_negative,
    CASE WHEN kind = 'double' THEN coalesce(whole, true) END AS whole_numbers
FROM declared JOIN different USING (column_name) LEFT JOIN numbers USING (column_name)
