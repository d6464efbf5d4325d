WITH counts AS (
    SELECT column_name, total, total - filled AS missing_count
    FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM customer_info)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (total))))
)
SELECT column_name, missing_count, round_even(10000 * missing_count / nullif(total, 0), 0) / 100 AS missing_percent,
    coalesce(missing_percent > 30, false) AS over_threshold,
    row_number() OVER (ORDER BY missing_count DESC, column_name)::INT AS missing_rank
FROM counts
