SELECT column_name, category_value, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category_value)::INT AS count_rank
FROM customer_info UNPIVOT (category_value FOR column_name IN (COLUMNS('_home$|complaints|stores|hour|^year_')))
GROUP BY column_name, category_value
