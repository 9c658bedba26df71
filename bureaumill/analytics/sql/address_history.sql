WITH observations AS (
    SELECT business_partner_id, reports.file_date, STRIP(street_number) AS street_number,
        STRIP(street_name_direction_apartment) AS street, STRIP(postal_code) AS postal_code
    FROM typed_address
    JOIN reports USING (report_no)
    WHERE segment_code = 'CA' AND business_partner_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY business_partner_id, reports.file_date
        ORDER BY report_no DESC, order_in_segment
    ) = 1
),
stays AS (
    SELECT business_partner_id, street_number, street, postal_code,
        min(file_date) AS valid_from, count(*) AS n_observations
    FROM (
        SELECT *, row_number() OVER (PARTITION BY business_partner_id ORDER BY file_date)
            - row_number() OVER (
                PARTITION BY business_partner_id, street_number, street, postal_code
                ORDER BY file_date
            ) AS days_elsewhere
        FROM observations
    )
    GROUP BY business_partner_id, street_number, street, postal_code, days_elsewhere
)
SELECT business_partner_id, row_number() OVER moves AS version, street_number, street, postal_code,
    valid_from, lead(valid_from) OVER moves AS valid_to, n_observations
FROM stays
WINDOW moves AS (PARTITION BY business_partner_id ORDER BY valid_from)
