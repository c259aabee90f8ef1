-- with: ledger
WITH names AS (SELECT nameOrig AS name FROM txn_log WHERE nameOrig IS NOT NULL
               UNION SELECT nameDest FROM txn_log WHERE nameDest IS NOT NULL),
types AS (SELECT DISTINCT type FROM txn_log WHERE type IS NOT NULL),
steps AS (SELECT DISTINCT step FROM txn_log WHERE step IS NOT NULL)
SELECT 1 AS check_order, 'type' AS "check", count(*) FILTER (WHERE type IS NULL OR type NOT IN (SELECT type FROM types)) AS violations FROM ledger
UNION ALL SELECT 2, 'sender', count(*) FILTER (WHERE name_orig IS NULL OR name_orig NOT IN (SELECT name FROM names)) FROM ledger
UNION ALL SELECT 3, 'receiver', count(*) FILTER (WHERE name_dest IS NULL OR name_dest NOT IN (SELECT name FROM names)) FROM ledger
UNION ALL SELECT 4, 'step', count(*) FILTER (WHERE step IS NULL OR step NOT IN (SELECT step FROM steps)) FROM ledger
