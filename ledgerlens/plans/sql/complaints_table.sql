-- with: complaints
SELECT * FROM complaints
