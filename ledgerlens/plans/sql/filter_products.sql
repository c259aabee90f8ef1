-- with: staged_complaints
SELECT * FROM staged_complaints
