WITH fitted AS (
    SELECT feature, feature IN ('is_male', 'customer_loyalty_flag') AS is_flag, median(value) AS middle,
        quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
    FROM customer_features UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (customer_id))))
    GROUP BY feature
),
cells AS (
    SELECT DISTINCT *
    FROM held_out_features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (customer_id))))
)
SELECT customer_id, feature, if(is_flag, 0, middle) AS centre, if(is_flag OR iqr = 0, 1, iqr) AS spread,
    (value - centre) / spread AS scaled_value, value AS restored_value
FROM cells JOIN fitted USING (feature)
