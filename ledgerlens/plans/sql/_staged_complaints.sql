SELECT CAST(complaint_id AS BIGINT) AS complaint_id, date_received, product, sub_product, issue, company, state,
       company_response
FROM complaint_feed
WHERE product IN ('Checking or savings account', 'Credit card')
