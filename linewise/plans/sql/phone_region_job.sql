-- Every traffic record with the region of its number.
SELECT flow_id, phone, flow, ts, CASE WHEN phone IS NULL THEN NULL ELSE CASE substring(CAST(abs(phone) AS VARCHAR), 1, 3) WHEN '136' THEN 'beijing' WHEN '137' THEN 'shanghai' WHEN '138' THEN 'shenzhen' ELSE 'foreign' END END AS region FROM phone_flows
