WITH members AS (
    SELECT features.*, segment
    FROM customer_features AS features JOIN customer_segments USING (customer_id)
    WHERE segment IS NOT NULL
),
means AS (
    SELECT segment, feature, avg(value) AS mean
    FROM members UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (customer_id, segment))))
    GROUP BY ALL
),
ordered AS (SELECT segment, list(feature ORDER BY mean DESC, feature) AS features FROM means GROUP BY segment)
SELECT segment, features[:5] AS top_features, features[-5:] AS bottom_features FROM ordered
