WITH pairs AS (
  SELECT DISTINCT f.cm_mac, c.cmts_id, c.cable_mac, c.sg_id, f.ptime
  FROM cm_scq_up_day_facts f JOIN up_channel_config c ON f.cmts_id = c.cmts_id AND f.channel_name = c.channel_name
  WHERE f.cm_mac IS NOT NULL AND f.ptime IS NOT NULL
), days AS (
  SELECT *, dense_rank() OVER (PARTITION BY cm_mac ORDER BY ptime) AS number FROM pairs
), islands AS (
  SELECT *, number - row_number() OVER (PARTITION BY cm_mac, cmts_id, cable_mac, sg_id ORDER BY ptime) AS island,
         max(number) OVER (PARTITION BY cm_mac) AS latest
  FROM days
)
SELECT cm_mac, cmts_id, cable_mac, sg_id, min(ptime) AS first_day, max(ptime) AS last_day, count(*) AS days,
       max(number) = any_value(latest) AS is_current
FROM islands GROUP BY cm_mac, cmts_id, cable_mac, sg_id, island
