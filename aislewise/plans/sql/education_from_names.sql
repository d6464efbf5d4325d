WITH names AS (
    SELECT customer_id, coalesce(customer_name, '') AS name, ' ' || chr(9) || chr(13) || chr(10) AS blanks,
        ['bsc.', 'msc.', 'phd.'] AS titles
    FROM customer_info
),
found AS (
    SELECT *, trim(name, blanks) AS stripped,
        CASE WHEN regexp_matches(stripped[5], '[ \t\r\n]') THEN list_position(titles, lower(stripped[:4])) END AS lead,
        [title FOR title IN titles IF contains(lower(name), title)][1] AS loose
    FROM names
)
SELECT customer_id,
    coalesce(lead, 0)::INT AS prefix_level,
    CASE WHEN lead IS NULL THEN stripped ELSE trim(stripped[5:], blanks) END AS prefix_name,
    coalesce(list_position(titles, loose), 0)::INT AS loose_level,
    trim(coalesce(replace(replace(name, upper(loose[1]) || loose[2:], ''), loose, ''), name), blanks) AS loose_name,
    CASE WHEN name[:4] IN ('Bsc.', 'Msc.', 'Phd.') THEN name[:4] ELSE 'Hsc.' END AS title,
    (title = 'Bsc.')::INT AS is_bsc,
    (title = 'Hsc.')::INT AS is_hsc,
    (title = 'Msc.')::INT AS is_msc,
    (title = 'Phd.')::INT AS is_phd
FROM found
