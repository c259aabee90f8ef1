-- with: monthly_complaints
SELECT * FROM monthly_complaints
