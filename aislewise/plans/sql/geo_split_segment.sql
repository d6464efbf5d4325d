SELECT customer_id,
    CASE WHEN abs(latitude) <= 90 AND abs(longitude) <= 180 THEN 2 * 6371.0088 * asin(sqrt(least(1,
        sin(radians(latitude - 44.5) / 2) ^ 2
        + cos(radians(44.5)) * cos(radians(latitude)) * sin(radians(longitude + 30.2) / 2) ^ 2))) END AS distance_km,
    coalesce(distance_km < 20, false) AS in_town,
    if(in_town, 'Unspecified', 'Out Of Town') AS segment
FROM customer_info
