WITH kept AS (
    SELECT *,
        CASE WHEN regexp_full_match(customer_birthdate, '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):\d\d [AP]M')
            THEN try_strptime(customer_birthdate, '%m/%d/%Y %I:%M %p') END AS birth,
        floor(floor((epoch(TIMESTAMP '2025-06-09') - epoch(birth)) / 86400) / 365) AS age,
        2 * pi() * CASE WHEN typical_hour > 24 THEN 24 ELSE typical_hour END / 24 AS angle,
        regexp_extract(lower(trim(customer_name, ' ' || chr(9) || chr(13) || chr(10))), '^(...)\.[ \t\r\n]', 1) AS title
    FROM customer_info
    WHERE year_first_transaction <= 2025
)
SELECT
    * EXCLUDE (customer_name, customer_gender, customer_birthdate, loyalty_card_number, birth, age, angle, title)
    REPLACE (
        coalesce(kids_home, 0) AS kids_home,
        coalesce(teens_home, 0) AS teens_home,
        coalesce(number_complaints, 0) AS number_complaints,
        CASE WHEN percentage_of_products_bought_promotion BETWEEN 0 AND 1
            THEN percentage_of_products_bought_promotion END AS percentage_of_products_bought_promotion
    ),
    sin(angle) AS hour_sin,
    cos(angle) AS hour_cos,
    CASE WHEN age BETWEEN 16 AND 100 THEN age END AS customer_age,
    (coalesce(loyalty_card_number, 0) <> 0)::INT AS customer_loyalty_flag,
    CASE customer_gender WHEN 'male' THEN 1 WHEN 'female' THEN 0 END AS is_male,
    CASE title WHEN 'bsc' THEN 1 WHEN 'msc' THEN 2 WHEN 'phd' THEN 3 ELSE 0 END AS education_level
FROM kept
