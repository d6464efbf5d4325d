WITH customers AS (
    SELECT if(contains(customer_name, 'Fishy'), 'trade', 'household') AS cohort, COLUMNS('^lifetime_spend_'),
        coalesce(list_sum([*COLUMNS('^lifetime_spend_')]), 0) AS total_spend
    FROM customer_info
),
cells AS (FROM customers UNPIVOT (spend FOR column_name IN (COLUMNS('spend')))),
curves AS (
    SELECT cohort, column_name, stddev_samp(spend) * pow(count(*), -0.2) AS bandwidth,
        min(spend) - 3 * bandwidth AS low, (max(spend) - min(spend) + 6 * bandwidth) / 199 AS step
    FROM cells
    GROUP BY cohort, column_name
    HAVING min(spend) < max(spend)
),
points AS (SELECT *, low + point_no * step AS value FROM (SELECT *, unnest(range(200))::INT AS point_no FROM curves))
SELECT cohort, column_name, point_no, value,
    avg(exp(-pow((value - spend) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density, bandwidth
FROM points JOIN cells USING (cohort, column_name)
GROUP BY cohort, column_name, point_no, value, bandwidth
