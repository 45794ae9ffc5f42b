WITH ${facts}
c AS (SELECT promo_code_id, tenant_key, trim(code) AS code, created_at FROM pcs WHERE code_type = 2 AND NOT is_deleted),
m AS (
  SELECT promo_code_id, count(*) FILTER (WHERE paid_amount > 0) AS orders,
         sum(paid_amount) FILTER (WHERE paid_amount > 0) AS revenue, sum(coalesce(promo_code_discount, 0)) AS discount,
         max(created_at) AS last_sale
  FROM pur WHERE promo_code_id IS NOT NULL GROUP BY 1)
SELECT c.tenant_key, c.promo_code_id, c.code, c.created_at,
  CAST(coalesce(m.orders, 0) AS BIGINT) AS orders, CAST(coalesce(m.revenue, 0) AS DECIMAL(18,2)) AS revenue,
  CAST(coalesce(m.discount, 0) AS DECIMAL(18,2)) AS discount, m.last_sale
FROM c LEFT JOIN m USING (promo_code_id)
