-- with: staged_complaints
SELECT complaint_id,
       CASE WHEN regexp_full_match(date_received, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(date_received, '%Y-%m-%d') AS DATE) END AS date_received,
       product, sub_product, issue, company, state, company_response AS resolution
FROM staged_complaints
