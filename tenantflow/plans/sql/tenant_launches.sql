WITH ${base} ${launch}
x AS (SELECT 1)
SELECT tenant_key, dt, episode, fee_start_date, fee_start, is_start FROM launches
