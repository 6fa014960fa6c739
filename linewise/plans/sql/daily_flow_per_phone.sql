-- Records and traffic per number and UTC day.
SELECT phone, timezone('UTC', ts)::DATE AS day, count(*)::BIGINT AS records, coalesce(sum(flow), 0)::BIGINT AS flow
FROM phone_flows WHERE phone IS NOT NULL GROUP BY ALL
