WITH ${base} ${launch}
x AS (SELECT 1)
SELECT tenant_key, episode, dt, v_start_days FROM ttl
