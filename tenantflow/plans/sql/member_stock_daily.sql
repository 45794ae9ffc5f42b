WITH ${base} ${stock}
x AS (SELECT 1)
SELECT tenant_key, dt, members, created_today, deleted_today FROM stock
