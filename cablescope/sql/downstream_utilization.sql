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
