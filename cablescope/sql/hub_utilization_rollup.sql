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
)
SELECT hub_id, count(*) AS service_groups, count(CASE WHEN us_above_thresh > 0 THEN 1 END) AS hot_groups,
       max(us_max_util) AS max_util, avg(us_avg_util) AS avg_of_avg_util,
       CAST(sum(us_above_thresh) AS BIGINT) AS hours_above
FROM uu GROUP BY hub_id
