WITH r AS (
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
dd AS (
WITH s AS (
  SELECT hub_id, cmts_id, cable_mac, start_time,
         CASE WHEN isnan(scqam_utilization) THEN NULL ELSE scqam_utilization END AS u
  FROM down_sg_util_facts
  WHERE start_time BETWEEN TIMESTAMP '2026-01-26 06:00:00' - INTERVAL 7 DAY
                       AND TIMESTAMP '2026-01-26 06:00:00'
), h AS (
  SELECT hub_id, cmts_id, cable_mac, date_trunc('hour', start_time) AS hr,
         max(u) AS peak, max(start_time) AS last_sample
  FROM s GROUP BY hub_id, cmts_id, cable_mac, date_trunc('hour', start_time)
)
SELECT hub_id, cmts_id, cable_mac,
       max(peak) AS ds_max_util, avg(peak) AS ds_avg_util,
       count(CASE WHEN peak > 80 THEN 1 END) AS ds_above_thresh,
       count(peak) AS ds_total_count,
       strftime(max(last_sample), '%Y-%m-%dT%H:%M:%SZ') AS iso_time_s
FROM h GROUP BY hub_id, cmts_id, cable_mac
),
pm AS (
WITH m AS (
  SELECT cmts_id, cable_mac, cm_mac, max(profile_max_bw_down) AS d, max(profile_max_bw_up) AS u
  FROM cm_data_day_facts
  WHERE ptime = (SELECT max(ptime) FROM cm_data_day_facts)
  GROUP BY cmts_id, cable_mac, cm_mac
)
SELECT cmts_id, cable_mac, avg(d) AS ds_avg_profile, avg(u) AS us_avg_profile, count(*) AS cm_count
FROM m GROUP BY cmts_id, cable_mac
),
dcc AS (
SELECT cmts_id, cable_mac, count(channel_name) AS channel_count
FROM down_channel_config WHERE width = 6000000
GROUP BY cmts_id, cable_mac
),
topo AS (
SELECT c.cmts_id, c.cable_mac, c.sg_id, min(c.channel_name) AS ref_chan,
       count(c.channel_name) AS uchc, min(p.fiber_node) AS fiber_node
FROM up_channel_config c
JOIN channel_to_phy_fiber_node p
  ON c.cmts_id = p.cmts_id AND c.channel_name = p.channel_name AND p.direction = 'UP'
GROUP BY c.cmts_id, c.cable_mac, c.sg_id
),
uc AS (
SELECT cmts_id, cable_mac, sg_id, count(DISTINCT channel_name) AS uchc
FROM up_channel_config
WHERE cmts_id IS NOT NULL AND cable_mac IS NOT NULL AND sg_id IS NOT NULL
GROUP BY cmts_id, cable_mac, sg_id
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
gmp AS (
WITH ch2 AS (
  SELECT cmts_id, cable_mac, channel_name,
         max(CASE WHEN isnan(ms_utilization) THEN NULL ELSE ms_utilization END) AS ms
  FROM up_util_facts
  WHERE ptime BETWEEN DATE '2026-01-19' AND DATE '2026-01-26'
  GROUP BY cmts_id, cable_mac, channel_name
), cfg AS (SELECT DISTINCT cmts_id, cable_mac, sg_id, channel_name FROM up_channel_config)
SELECT c.cmts_id, c.cable_mac, c.sg_id, max(ch.ms) AS ms_utilization
FROM ch2 ch JOIN cfg c
  ON ch.cmts_id IS NOT DISTINCT FROM c.cmts_id AND ch.cable_mac IS NOT DISTINCT FROM c.cable_mac
 AND ch.channel_name IS NOT DISTINCT FROM c.channel_name
WHERE c.cmts_id IS NOT NULL AND c.cable_mac IS NOT NULL AND c.sg_id IS NOT NULL
GROUP BY c.cmts_id, c.cable_mac, c.sg_id
),
dmc AS (
  SELECT cmts_id, cable_mac, CAST(sum(us_cm_count) AS BIGINT) AS ds_cm_count FROM mc
  WHERE cmts_id IS NOT NULL AND cable_mac IS NOT NULL GROUP BY cmts_id, cable_mac
)
SELECT uu.hub_id, uu.cmts_id, uu.cable_mac, uu.sg_id, uu.us_max_util, uu.us_avg_util, uu.us_above_thresh,
       uu.us_total_count, uu.iso_time_s, dd.hub_id AS hub_id_ds, dd.ds_max_util, dd.ds_avg_util,
       dd.ds_above_thresh, dd.ds_total_count, dd.iso_time_s AS iso_time_s_ds, pm.ds_avg_profile,
       pm.us_avg_profile, pm.cm_count, dcc.channel_count, topo.fiber_node, uc.uchc, mc.us_cm_count,
       mc.docsis20_cm_count, mc.docsis30_cm_count, mc.docsis31_cm_count, mc.sg_size, dmc.ds_cm_count,
       gmp.ms_utilization
FROM uu
LEFT JOIN dd ON uu.cmts_id IS NOT DISTINCT FROM dd.cmts_id AND uu.cable_mac IS NOT DISTINCT FROM dd.cable_mac
LEFT JOIN pm ON uu.cmts_id IS NOT DISTINCT FROM pm.cmts_id AND uu.cable_mac IS NOT DISTINCT FROM pm.cable_mac
LEFT JOIN dcc ON uu.cmts_id IS NOT DISTINCT FROM dcc.cmts_id AND uu.cable_mac IS NOT DISTINCT FROM dcc.cable_mac
LEFT JOIN topo ON uu.cmts_id IS NOT DISTINCT FROM topo.cmts_id AND uu.cable_mac IS NOT DISTINCT FROM topo.cable_mac AND uu.sg_id IS NOT DISTINCT FROM topo.sg_id
LEFT JOIN uc ON uu.cmts_id IS NOT DISTINCT FROM uc.cmts_id AND uu.cable_mac IS NOT DISTINCT FROM uc.cable_mac AND uu.sg_id IS NOT DISTINCT FROM uc.sg_id
LEFT JOIN mc ON uu.cmts_id IS NOT DISTINCT FROM mc.cmts_id AND uu.cable_mac IS NOT DISTINCT FROM mc.cable_mac AND uu.sg_id IS NOT DISTINCT FROM mc.sg_id
LEFT JOIN gmp ON uu.cmts_id IS NOT DISTINCT FROM gmp.cmts_id AND uu.cable_mac IS NOT DISTINCT FROM gmp.cable_mac AND uu.sg_id IS NOT DISTINCT FROM gmp.sg_id
LEFT JOIN dmc ON uu.cmts_id IS NOT DISTINCT FROM dmc.cmts_id AND uu.cable_mac IS NOT DISTINCT FROM dmc.cable_mac
)
SELECT sha256(to_json([hub_id, hub_id_ds, cmts_id, cable_mac, CAST(sg_id AS VARCHAR), '2026-01-19'])) AS doc_id,
       '2026-01-20T00:00:00Z' AS "@timestamp",
       '1' AS "@version",
       'up-sg-util-facts' AS type,
       hub_id AS hub_id,
       cmts_id AS cmts_id,
       cable_mac AS cable_mac,
       sg_id AS sg_id,
       cmts_id || ' ' || cable_mac AS "G-DSG",
       cmts_id || ' ' || cable_mac || ' ' || CAST(sg_id AS VARCHAR) AS "G-USG",
       '2026-01-20T00:00:00Z' AS iso_time_s,
       fiber_node AS fiber_node,
       CAST(trunc(ds_cm_count) AS BIGINT) AS ds_modem_count,
       CAST(trunc(us_cm_count) AS BIGINT) AS us_modem_count,
       CAST(trunc(sg_size) AS BIGINT) AS sg_size,
       CAST(trunc(us_max_util) AS BIGINT) AS us_max_util,
       CAST(trunc(us_avg_util) AS BIGINT) AS us_avg_util,
       CAST(trunc(us_above_thresh) AS BIGINT) AS us_above_thresh,
       CAST(trunc(uchc) AS BIGINT) AS us_chcount,
       CAST(trunc(ds_max_util) AS BIGINT) AS ds_max_util,
       CAST(trunc(ds_avg_util) AS BIGINT) AS ds_avg_util,
       CAST(trunc(ds_above_thresh) AS BIGINT) AS ds_above_thresh,
       CAST(trunc(channel_count) AS BIGINT) AS ds_chcount,
       CAST(trunc(docsis20_cm_count) AS BIGINT) AS docsis20_cm_count,
       CAST(trunc(docsis30_cm_count) AS BIGINT) AS docsis30_cm_count,
       CAST(trunc(docsis31_cm_count) AS BIGINT) AS docsis31_cm_count,
       CAST(trunc(ms_utilization) AS BIGINT) AS ms_utilization,
       CAST(trunc(ds_avg_profile) AS BIGINT) AS ds_mix_profile,
       CAST(trunc(us_avg_profile) AS BIGINT) AS us_mix_profile
FROM r WHERE fiber_node IS NOT NULL
