WITH ${sold},
s AS (SELECT DISTINCT tenant_key, member_id, mailing_id, created_at FROM mailing_sends WHERE delivered AND created_at IS NOT NULL),
p AS (SELECT * FROM sold WHERE paid_amount > 0 AND member_id IS NOT NULL),
touch AS (
  SELECT p.purchase_id, arg_max(s.mailing_id, (s.created_at, s.mailing_id)) AS mailing_id
  FROM p JOIN s ON s.tenant_key = p.tenant_key AND s.member_id = p.member_id
    AND s.created_at <= p.created_at AND s.created_at >= p.created_at - INTERVAL 168 HOUR
  GROUP BY 1),
r AS (
  SELECT p.tenant_key, t.mailing_id, p.paid_amount, 1 AS touched, CAST(coalesce(p.mailing_id = t.mailing_id, false) AS INTEGER) AS agreed, 0 AS attributed
  FROM p JOIN touch t USING (purchase_id)
  UNION ALL
  SELECT tenant_key, mailing_id, paid_amount, 0, 0, 1 FROM p WHERE mailing_id IS NOT NULL)
SELECT tenant_key, mailing_id, CAST(sum(touched) AS BIGINT) AS touched, CAST(sum(touched * paid_amount) AS DECIMAL(28,2)) AS touched_revenue,
       CAST(sum(attributed) AS BIGINT) AS attributed, CAST(sum(attributed * paid_amount) AS DECIMAL(28,2)) AS attributed_revenue,
       CAST(sum(agreed) AS BIGINT) AS agreed
FROM r GROUP BY 1, 2
