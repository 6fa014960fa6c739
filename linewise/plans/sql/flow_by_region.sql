-- Records, traffic and distinct numbers per region.
SELECT region, count(*)::BIGINT AS records, coalesce(sum(flow), 0)::BIGINT AS flow, count(DISTINCT phone)::BIGINT AS phones
FROM (SELECT phone, flow, CASE WHEN phone IS NULL THEN NULL ELSE CASE substring(CAST(abs(phone) AS VARCHAR), 1, 3) WHEN '136' THEN 'beijing' WHEN '137' THEN 'shanghai' WHEN '138' THEN 'shenzhen' ELSE 'foreign' END END AS region FROM phone_flows) WHERE region IS NOT NULL GROUP BY region
