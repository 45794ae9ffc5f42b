WITH ${base}
x AS (SELECT 1)
SELECT tenant_key, status, created_at, dt_from, dt_to FROM status_iv
