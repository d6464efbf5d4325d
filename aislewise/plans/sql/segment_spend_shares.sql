WITH members AS (
    SELECT customer_info.*, segment
    FROM customer_info JOIN customer_segments USING (customer_id)
    WHERE segment IS NOT NULL
),
totalled AS (SELECT *, coalesce(list_sum([*COLUMNS('^lifetime_spend_')]), 0) AS total FROM members)
SELECT segment, replace(name, 'lifetime_spend_', '') AS category, count(*) AS customers,
    count(*) FILTER (total > 0) AS spenders, avg(total) AS mean_total,
    avg(if(total > 0, coalesce(spend, 0) / total, 0)) AS mean_share
FROM totalled UNPIVOT INCLUDE NULLS (spend FOR name IN (COLUMNS('^lifetime_spend_')))
GROUP BY ALL
