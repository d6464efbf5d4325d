-- The blank row keeps every column in the result when the table is empty.
WITH padded AS (FROM customer_info UNION ALL BY NAME SELECT NULL::BIGINT AS customer_id),
described AS (
    SELECT column_name,
        count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
        quantile_cont(value, 0.25) AS q1, median(value) AS median_value, quantile_cont(value, 0.75) AS q3,
        max(value) AS max_value,
        CASE WHEN count(value) > 2 THEN if(min(value) = max(value), 0, skewness(value - middle)) END AS skewness
    FROM (
        SELECT column_name, value, avg(value) OVER (PARTITION BY column_name) AS middle
        FROM padded UNPIVOT INCLUDE NULLS (
            value FOR column_name IN (COLUMNS('_home$|complaints|stores|hour|^lifetime_|promotion|^year_|card|itude$'))
        )
    )
    GROUP BY column_name
)
SELECT *, row_number() OVER (ORDER BY abs(skewness) DESC NULLS LAST, column_name)::INT AS skew_rank FROM described
