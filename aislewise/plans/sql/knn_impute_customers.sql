WITH cells AS (
    SELECT customer_id, column_name, value, avg(value) OVER same AS mean,
        coalesce(nullif(stddev_pop(value) OVER same, 0), 1) AS spread
    FROM customer_info UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS('_home$|complaints|stores|hour|^lifetime_|promotion|^year_|itude$'))
    )
    WINDOW same AS (PARTITION BY column_name)
),
gaps AS (SELECT customer_id, column_name FROM cells WHERE value IS NULL),
distances AS (
    SELECT own.customer_id, other.customer_id AS donor_id,
        avg(((own.value - other.value) / own.spread) ^ 2) AS standardized, avg((own.value - other.value) ^ 2) AS raw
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
    SELECT customer_id, column_name,
        list_avg(min_by(value, (standardized, donor_id), 5)) AS standardized,
        list_avg(min_by(value, (raw, donor_id), 5)) AS raw
    FROM donors
    GROUP BY ALL
)
SELECT customer_id, column_name, coalesce(standardized, mean) AS imputed_value, coalesce(raw, mean) AS imputed_unscaled
FROM cells LEFT JOIN estimates USING (customer_id, column_name)
WHERE value IS NULL
