WITH p AS (
  SELECT DISTINCT f.ptime, f.cm_mac, c.cmts_id, c.cable_mac, c.sg_id
  FROM cm_scq_up_day_facts f
  JOIN up_channel_config c ON f.cmts_id = c.cmts_id AND f.channel_name = c.channel_name
  WHERE f.cm_mac IS NOT NULL
)
SELECT ptime, cm_mac, count(*) AS groups, count(DISTINCT cmts_id) AS cmts_count
FROM p GROUP BY ptime, cm_mac HAVING count(*) >= 2
