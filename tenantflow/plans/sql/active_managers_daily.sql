WITH ${base}
x AS (SELECT 1)
SELECT account_manager, dt, CAST(sum(fee) AS BIGINT) AS fee, CAST(CASE WHEN sum(fee) > 0 THEN 1 ELSE 0 END AS INTEGER) AS active_flag
FROM ledger WHERE account_manager IS NOT NULL GROUP BY account_manager, dt
