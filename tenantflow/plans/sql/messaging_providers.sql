WITH tn AS (SELECT * FROM tenants WHERE NOT coalesce(is_test, false))
SELECT tenant_key,
  CASE WHEN json_valid(settings) THEN nullif(trim(json_extract_string(settings, '$.smsProvider')), '') END AS sms_provider,
  CASE WHEN json_valid(settings) THEN nullif(trim(json_extract_string(settings, '$.smsSender')), '') END AS sms_sender,
  CASE WHEN json_valid(settings) THEN nullif(trim(json_extract_string(settings, '$.emailFrom')), '') END AS email_from,
  coalesce(CASE WHEN json_valid(settings) THEN json_extract(settings, '$.viberEnabled')::VARCHAR = 'true' END, false) AS viber_enabled,
  sms_price, viber_price
FROM tn
