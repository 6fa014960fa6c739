-- Records unfit for billing with the first reason that applies.
SELECT * FROM (
  SELECT flow_id, phone, flow, ts,
         CASE WHEN phone IS NULL THEN 'phone_null' WHEN length(CAST(abs(phone) AS VARCHAR)) < 11 THEN 'phone_short'
              WHEN flow IS NULL THEN 'flow_null' WHEN flow < 0 THEN 'flow_negative' END AS reason
  FROM phone_flows
) WHERE reason IS NOT NULL
