WITH mc AS (
WITH f AS (
  SELECT * FROM cm_scq_up_day_facts
  WHERE ptime = (SELECT max(ptime) FROM cm_scq_up_day_facts)
    AND cable_mac IS NOT NULL AND cable_mac <> ''
), p AS (
  SELECT f.cmts_id, f.cable_mac, c.sg_id, f.cm_mac, a.base_capability
  FROM f JOIN up_channel_config c ON f.cmts_id = c.cmts_id AND f.channel_name = c.channel_name
  LEFT JOIN cm_attributes a ON a.macaddr = f.cm_mac
), g AS (
  SELECT cmts_id, cable_mac, sg_id,
         count(DISTINCT cm_mac) AS us_cm_count,
         count(DISTINCT CASE WHEN base_capability = 'docsis20' THEN cm_mac END) AS docsis20_cm_count,
         count(DISTINCT CASE WHEN base_capability = 'docsis30' THEN cm_mac END) AS docsis30_cm_count,
         count(DISTINCT CASE WHEN base_capability = 'docsis31' THEN cm_mac END) AS docsis31_cm_count
  FROM p GROUP BY cmts_id, cable_mac, sg_id
), z AS (
  SELECT cmts_id, cable_mac, count(DISTINCT sg_id) AS sg_size
  FROM up_channel_config GROUP BY cmts_id, cable_mac
)
SELECT g.*, z.sg_size
FROM g LEFT JOIN z ON g.cmts_id = z.cmts_id AND g.cable_mac = z.cable_mac
)
SELECT cmts_id, cable_mac, CAST(sum(us_cm_count) AS BIGINT) AS ds_cm_count
FROM mc WHERE cmts_id IS NOT NULL AND cable_mac IS NOT NULL
GROUP BY cmts_id, cable_mac
