WITH features AS (
    SELECT customer_id, COLUMNS('_home$|complaints|stores|hour|distinct_products'),
        CASE WHEN percentage_of_products_bought_promotion IS NOT NULL
            THEN least(greatest(percentage_of_products_bought_promotion, 0), 1) END * 100 AS promotion_percent,
        2024 - year(
            CASE WHEN regexp_full_match(customer_birthdate, '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):\d\d [AP]M')
                THEN try_strptime(customer_birthdate, '%m/%d/%Y %I:%M %p') END
        )::DOUBLE AS age,
        2024 - year_first_transaction AS tenure,
        CASE customer_gender WHEN 'male' THEN 1 WHEN 'female' THEN 0 END::DOUBLE AS male,
        (loyalty_card_number IS NOT NULL)::DOUBLE AS loyalty_card,
        total_spend,
        100 * COLUMNS('^lifetime_spend_(.*)') / nullif(total_spend, 0) AS "pct_spend_\1"
    FROM (SELECT *, coalesce(list_sum([*COLUMNS('^lifetime_spend_')]), 0) AS total_spend FROM customer_info)
),
cells AS (
    SELECT *, median(value) OVER same AS centre,
        coalesce(nullif(quantile_cont(value, 0.75) OVER same - quantile_cont(value, 0.25) OVER same, 0), 1) AS spread
    FROM features UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (customer_id))))
    WINDOW same AS (PARTITION BY column_name)
),
gaps AS (SELECT customer_id, column_name FROM cells WHERE value IS NULL),
distances AS (
    SELECT own.customer_id, other.customer_id AS donor_id,
        avg(((own.value - other.value) / own.spread) ^ 2) AS distance
    FROM cells AS own JOIN cells AS other USING (column_name)
    WHERE own.customer_id IN (SELECT customer_id FROM gaps) AND own.value IS NOT NULL AND other.value IS NOT NULL
    GROUP BY ALL
),
donors AS (
    SELECT distances.*, gaps.column_name, cells.value
    FROM gaps
    JOIN distances USING (customer_id)
    JOIN cells ON cells.customer_id = donor_id AND cells.column_name = gaps.column_name
    WHERE cells.value IS NOT NULL
),
estimates AS (
    SELECT customer_id, column_name, list_avg(min_by(value, (distance, donor_id), 5)) AS estimate
    FROM donors
    GROUP BY ALL
)
SELECT customer_id, column_name AS feature,
    CASE WHEN regexp_matches(column_name, '_home$|complaints|stores')
        THEN round_even(coalesce(value, estimate), 0) ELSE coalesce(value, estimate) END AS filled_value,
    (filled_value - centre) / spread AS scaled_value
FROM cells LEFT JOIN estimates USING (customer_id, column_name)
