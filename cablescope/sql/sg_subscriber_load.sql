WITH uu AS (
WITH s AS (
  SELECT hub_id, cmts_id, cable_mac, sg_id, start_time,
         CASE WHEN isnan(scqam_utilization) THEN NULL ELSE scqam_utilization END AS u
  FROM up_sg_util_facts
  WHERE start_time BETWEEN TIMESTAMP '2026-01-26 06:00:00' - INTERVAL 7 DAY
                       AND TIMESTAMP '2026-01-26 06:00:00'
), h AS (
  SELECT hub_id, cmts_id, cable_mac, sg_id, date_trunc('hour', start_time) AS hr,
         max(u) AS peak, max(start_time) AS last_sample
  FROM s GROUP BY hub_id, cmts_id, cable_mac, sg_id, date_trunc('hour', start_time)
)
SELECT hub_id, cmts_id, cable_mac, sg_id,
       max(peak) AS us_max_util, avg(peak) AS us_avg_util,
       count(CASE WHEN peak > 80 THEN 1 END) AS us_above_thresh,
       count(peak) AS us_total_count,
       strftime(max(last_sample), '%Y-%m-%dT%H:%M:%SZ') AS iso_time_s
FROM h GROUP BY hub_id, cmts_id, cable_mac, sg_id
),
mc AS (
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
),
j AS (
  SELECT uu.hub_id, uu.cmts_id, uu.cable_mac, uu.sg_id, uu.us_max_util, mc.us_cm_count,
         100.0 * uu.us_max_util / mc.us_cm_count AS util_per_100_modems
  FROM uu JOIN mc ON uu.cmts_id = mc.cmts_id AND uu.cable_mac = mc.cable_mac AND uu.sg_id = mc.sg_id
  WHERE mc.us_cm_count > 0
)
SELECT hub_id, cmts_id, cable_mac, sg_id, us_max_util, us_cm_count, util_per_100_modems,
       CAST(row_number() OVER (ORDER BY util_per_100_modems DESC NULLS LAST, hub_id NULLS LAST,
            cmts_id NULLS LAST, cable_mac NULLS LAST, sg_id NULLS LAST) AS INTEGER) AS rank
FROM j
