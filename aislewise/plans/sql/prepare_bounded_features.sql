WITH features AS (
    SELECT customer_id, COLUMNS('_home$|complaints|stores|hour|^lifetime_|promotion'),
        floor((epoch(TIMESTAMP '2025-06-09') - epoch(
            CASE WHEN regexp_full_match(customer_birthdate, '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):\d\d [AP]M')
                THEN try_strptime(customer_birthdate, '%m/%d/%Y %I:%M %p') END
        )) / 86400) / 365.25 AS age,
        2025 - year_first_transaction AS tenure,
        (loyalty_card_number IS NOT NULL)::DOUBLE AS has_loyalty_card,
        CASE
            WHEN regexp_matches(lower(customer_name), '(^|[ \t\r\n])(phd|dr\.)($|[ \t\r\n,.])') THEN 22
            WHEN regexp_matches(lower(customer_name), '(^|[ \t\r\n])(msc|m\.sc|ms|ma)($|[ \t\r\n,.])') THEN 17
            WHEN regexp_matches(lower(customer_name), '(^|[ \t\r\n])(bsc|bs|ba|lic\.)($|[ \t\r\n,.])') THEN 15
            ELSE 12
        END::DOUBLE AS years_education
    FROM customer_info
),
caps(feature, cap) AS (
    VALUES ('kids_home', 3), ('teens_home', 2), ('number_complaints', 2), ('distinct_stores_visited', 6)
),
cells AS (FROM features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (customer_id))))),
capped AS (SELECT customer_id, feature, if(value > cap, cap, value) AS value FROM cells LEFT JOIN caps USING (feature)),
filled AS (
    SELECT customer_id, feature, coalesce(value, median(value) OVER (PARTITION BY feature)) AS filled_value FROM capped
)
SELECT *,
    CASE WHEN feature = 'has_loyalty_card' THEN filled_value
        ELSE (filled_value - avg(filled_value) OVER same) / coalesce(nullif(stddev_pop(filled_value) OVER same, 0), 1)
    END AS scaled_value
FROM filled
WINDOW same AS (PARTITION BY feature)
