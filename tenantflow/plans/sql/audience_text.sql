WITH m AS (
  SELECT mailing_id, tenant_key,
    CASE WHEN json_valid(recipients) THEN CASE json_extract(recipients, '$.all')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END END AS audience_all,
    CASE WHEN json_valid(recipients) THEN list_filter(CAST(json_extract_string(recipients, '$.filters.configuration[*].text') AS VARCHAR[]), lambda x: x IS NOT NULL) END AS texts
  FROM mailings),
h AS (SELECT mailing_id, tenant_key, audience_all, CASE WHEN len(texts) > 0 THEN array_to_string(texts, ' ') END AS html FROM m)
SELECT mailing_id, tenant_key, audience_all,
  trim(regexp_replace(
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
      '(?is)<script\b[^>]*>.*?</script\s*>', '', 'g'), '(?is)<style\b[^>]*>.*?</style\s*>', '', 'g'),
      '(?s)<[^>]*>', '', 'g'),
    '\s+', ' ', 'g')) AS audience_text
FROM h
