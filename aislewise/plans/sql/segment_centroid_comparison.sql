WITH members AS (
    SELECT customer_info.*, segment
    FROM customer_info JOIN customer_segments USING (customer_id)
    WHERE segment IS NOT NULL
),
centroids AS (
    -- The mean of a constant is that constant, although its computed average may be a hair off.
    SELECT segment, false AS is_mean_row, column_name, if(min(value) = max(value), min(value), avg(value)) AS centroid
    FROM members UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS('_home$|complaints|stores|hour|^lifetime_|promotion'))
    )
    GROUP BY ALL
),
ranges AS (SELECT column_name, min(centroid) AS low, max(centroid) AS high FROM centroids GROUP BY ALL),
compared AS (FROM centroids UNION ALL SELECT 'mean', true, column_name, avg(centroid) FROM centroids GROUP BY ALL)
SELECT compared.*, (centroid - low) / if(high > low, high - low, 1) AS scaled_value
FROM compared JOIN ranges USING (column_name)
