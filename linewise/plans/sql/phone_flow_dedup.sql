-- One row per record id.
SELECT DISTINCT flow_id, phone, flow, ts FROM phone_flows
