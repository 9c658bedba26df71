SELECT
    id, file_name, file_date, business_partner_id, body AS mfile,
    header_fields.* REPLACE (
        AS_DATE(file_since_date) AS file_since_date,
        AS_DATE(last_activity_date) AS last_activity_date,
        AS_DATE(this_report_date) AS this_report_date,
        AS_DATE(subjects_birth_age_date) AS subjects_birth_age_date
    )
FROM reports
JOIN header_fields USING (report_no)
