WITH RECURSIVE homes AS (
    SELECT DISTINCT bus_ptnr AS id,
        [STRIP(street_number), STRIP(street_name_direction_apartment), STRIP(postal_code)]
            AS address
    FROM typed_address
    WHERE NOT list_contains(address, '')
),
walks(id, hops, source) AS (
    SELECT DISTINCT id, 0, id FROM typed_header WHERE alert_indicator_flag = 'Y'
    UNION ALL
    SELECT id, hops + 1, min(source)
    FROM (
        SELECT address, hops, min(source) AS source
        FROM walks JOIN homes USING (id)
        WHERE hops < 5
        GROUP BY ALL
    )
    JOIN homes USING (address)
    GROUP BY ALL
)
SELECT id, min(hops) AS hops, arg_min(source, hops) AS nearest_alert_id
FROM walks
GROUP BY id
