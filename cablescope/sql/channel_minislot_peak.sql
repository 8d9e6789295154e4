SELECT cmts_id, cable_mac, channel_name,
       max(CASE WHEN isnan(ms_utilization) THEN NULL ELSE ms_utilization END) AS ms_utilization
FROM up_util_facts
WHERE ptime BETWEEN DATE '2026-01-19' AND DATE '2026-01-26'
GROUP BY cmts_id, cable_mac, channel_name
