SELECT source_row, step, type,
       CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
       nameOrig AS name_orig,
       CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS old_balance_org,
       CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS new_balance_org,
       nameDest AS name_dest,
       CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END AS old_balance_dest,
       CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END AS new_balance_dest,
       isFraud AS is_fraud, isFlaggedFraud AS is_flagged_fraud
FROM txn_log
