-- The ten numbers with most traffic per region.
SELECT region, rank, phone, flow FROM (
  SELECT region, phone, flow, row_number() OVER (PARTITION BY region ORDER BY flow DESC, phone)::INTEGER AS rank
  FROM (SELECT phone, CASE WHEN phone IS NULL THEN NULL ELSE CASE substring(CAST(abs(phone) AS VARCHAR), 1, 3) WHEN '136' THEN 'beijing' WHEN '137' THEN 'shanghai' WHEN '138' THEN 'shenzhen' ELSE 'foreign' END END AS region, coalesce(sum(flow), 0)::BIGINT AS flow
        FROM phone_flows WHERE phone IS NOT NULL GROUP BY phone)
) WHERE rank <= 10
