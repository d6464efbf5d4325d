WITH members AS (
    SELECT customer_info.*, segment
    FROM customer_info JOIN customer_segments USING (customer_id)
    WHERE segment IS NOT NULL
),
flags(attribute, flag_value) AS (
    VALUES ('gender', 'male'), ('gender', 'female'), ('loyalty_card', 'yes'), ('loyalty_card', 'no')
),
counts AS (
    SELECT segment, attribute, flag_value, count(*) FILTER (
        flag_value = if(attribute = 'gender', customer_gender, if(loyalty_card_number IS NULL, 'no', 'yes'))
    ) AS customers
    FROM members, flags
    GROUP BY ALL
)
SELECT *, customers / nullif(sum(customers) OVER (PARTITION BY segment, attribute), 0) AS share FROM counts
