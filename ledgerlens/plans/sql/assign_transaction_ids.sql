-- with: transformed
SELECT transaction_id, source_row FROM transformed
