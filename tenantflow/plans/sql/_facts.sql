tn AS (SELECT * FROM tenants WHERE NOT coalesce(is_test, false)),
pur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY loaded_at) AS rn FROM purchases
    WHERE tenant_key IN (SELECT tenant_key FROM tn)) WHERE rn = 1),
chg AS (SELECT DISTINCT tenant_key, billed_at, operation, billing_amount, stat_amount, mailing_id
        FROM charges WHERE tenant_key IN (SELECT tenant_key FROM tn)),
mls AS (SELECT * FROM mailings WHERE tenant_key IN (SELECT tenant_key FROM tn)),
snd AS (SELECT * FROM mailing_sends WHERE tenant_key IN (SELECT tenant_key FROM tn)),
pcs AS (SELECT * FROM promo_codes WHERE tenant_key IN (SELECT tenant_key FROM tn)),
