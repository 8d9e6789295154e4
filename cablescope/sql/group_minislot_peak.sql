WITH ch AS (
  SELECT cmts_id, cable_mac, channel_name,
         max(CASE WHEN isnan(ms_utilization) THEN NULL ELSE ms_utilization END) AS ms
  FROM up_util_facts
  WHERE ptime BETWEEN DATE '2026-01-19' AND DATE '2026-01-26'
  GROUP BY cmts_id, cable_mac, channel_name
), cfg AS (SELECT DISTINCT cmts_id, cable_mac, sg_id, channel_name FROM up_channel_config)
SELECT c.cmts_id, c.cable_mac, c.sg_id, max(ch.ms) AS ms_utilization
FROM ch JOIN cfg c
  ON ch.cmts_id IS NOT DISTINCT FROM c.cmts_id AND ch.cable_mac IS NOT DISTINCT FROM c.cable_mac
 AND ch.channel_name IS NOT DISTINCT FROM c.channel_name
WHERE c.cmts_id IS NOT NULL AND c.cable_mac IS NOT NULL AND c.sg_id IS NOT NULL
GROUP BY c.cmts_id, c.cable_mac, c.sg_id
