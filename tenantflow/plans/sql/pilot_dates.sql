WITH ${base} ${launch}
x AS (SELECT 1)
SELECT tenant_key, pilot_from, CAST(pilot_to AS DATE) AS pilot_to FROM pilots
