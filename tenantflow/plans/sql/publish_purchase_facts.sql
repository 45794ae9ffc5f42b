WITH ${sold},
g AS (SELECT tenant_key, purchase_id, count(DISTINCT gift_card_id) AS n FROM gift_card_uses GROUP BY 1, 2)
SELECT s.purchase_id, s.tenant_key, s.dt, s.member_id, CAST(coalesce(s.paid_amount, 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(s.offer_discount, 0) + coalesce(s.promo_code_discount, 0) + coalesce(s.bonuses_discount, 0) AS DECIMAL(18,2)) AS discount,
       coalesce(CAST(len(list_distinct(list_transform(s.offer_lines, lambda x: x.offer_id))) AS BIGINT), 0) AS offers,
       coalesce(g.n, 0) AS gift_cards, a.type AS mailing_type, c.code_type,
       (s.member_id IS NOT NULL AND m.member_id IS NULL) OR (s.mailing_id IS NOT NULL AND a.mailing_id IS NULL)
         OR (s.promo_code_id IS NOT NULL AND c.promo_code_id IS NULL) AS broken
FROM sold s LEFT JOIN g USING (tenant_key, purchase_id)
LEFT JOIN members m ON m.tenant_key = s.tenant_key AND m.member_id = s.member_id
LEFT JOIN mailings a ON a.tenant_key = s.tenant_key AND a.mailing_id = s.mailing_id
LEFT JOIN promo_codes c ON c.tenant_key = s.tenant_key AND c.promo_code_id = s.promo_code_id
