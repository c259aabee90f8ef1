SELECT 'txn_log' AS source, CAST(o AS INTEGER) AS column_order, c AS column_name, true AS present, n AS non_null_rows
FROM (SELECT unnest([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11]) AS o,
             unnest(['step', 'type', 'amount', 'nameOrig', 'oldbalanceOrg', 'newbalanceOrig', 'nameDest',
                     'oldbalanceDest', 'newbalanceDest', 'isFraud', 'isFlaggedFraud']) AS c,
             unnest([count(step), count(type), count(amount), count(nameOrig), count(oldbalanceOrg), count(newbalanceOrig),
                     count(nameDest), count(oldbalanceDest), count(newbalanceDest), count(isFraud), count(isFlaggedFraud)]) AS n
      FROM txn_log)
UNION ALL
SELECT 'complaint_feed', CAST(o AS INTEGER), c, true, n
FROM (SELECT unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS o,
             unnest(['complaint_id', 'date_received', 'product', 'sub_product', 'issue', 'company', 'state', 'company_response']) AS c,
             unnest([count(complaint_id), count(date_received), count(product), count(sub_product), count(issue), count(company),
                     count(state), count(company_response)]) AS n
      FROM complaint_feed)
