WITH known AS (
    SELECT *, coalesce(list_sum([*COLUMNS('^lifetime_spend_')]), 0) AS total_spend, lower(customer_name) AS name,
        CASE WHEN regexp_full_match(customer_birthdate, '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):\d\d [AP]M')
            THEN try_strptime(customer_birthdate, '%m/%d/%Y %I:%M %p') END AS birth
    FROM customer_info
    WHERE lifetime_spend_fish >= 0 AND lifetime_spend_meat >= 0
)
SELECT customer_id,
    CASE WHEN contains(customer_name, 'Fishy') THEN 'trade' ELSE 'household' END AS cohort,
    CASE
        WHEN lifetime_spend_fish > 0 AND lifetime_spend_meat > 0 THEN 'Fish and Meat'
        WHEN lifetime_spend_fish > 0 THEN 'Only Fish'
        WHEN lifetime_spend_meat > 0 THEN 'Only Meat'
        ELSE 'No Fish or Meat'
    END AS diet,
    (2025 - year(birth))::INT AS age,
    2025 - year_first_transaction AS tenure,
    (coalesce(loyalty_card_number, 0) <> 0)::INT AS loyalty,
    CASE WHEN 'bsc.' IN name THEN 1 WHEN 'msc.' IN name THEN 2 WHEN 'phd.' IN name THEN 3 ELSE 0 END AS education,
    kids_home + teens_home AS children,
    CASE WHEN percentage_of_products_bought_promotion IS NOT NULL
        THEN least(greatest(percentage_of_products_bought_promotion, 0), 1) END AS promotion,
    total_spend,
    COLUMNS('^lifetime_spend_(.*)') / nullif(total_spend + 0.01, 0) AS "share_\1"
FROM known
