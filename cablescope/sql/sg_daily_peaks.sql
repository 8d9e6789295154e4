WITH hp AS (
  SELECT hub_id, cmts_id, cable_mac, sg_id, date_trunc('hour', start_time) AS hour_start,
         max(CASE WHEN isnan(scqam_utilization) THEN NULL ELSE scqam_utilization END) AS peak_util,
         max(start_time) AS last_sample
  FROM up_sg_util_facts GROUP BY hub_id, cmts_id, cable_mac, sg_id, date_trunc('hour', start_time)
),
d AS (
  SELECT *, CAST(hour_start AS DATE) AS day,
         max(peak_util) OVER (PARTITION BY hub_id, cmts_id, cable_mac, sg_id, CAST(hour_start AS DATE)) AS day_max
  FROM hp
)
SELECT hub_id, cmts_id, cable_mac, sg_id, day, max(peak_util) AS busy_hour_util,
       min(CASE WHEN peak_util = day_max THEN hour_start END) AS busy_hour,
       avg(peak_util) AS avg_hourly_peak,
       count(CASE WHEN peak_util > 80 THEN 1 END) AS hours_above_80,
       count(peak_util) AS hours_reported
FROM d GROUP BY hub_id, cmts_id, cable_mac, sg_id, day
