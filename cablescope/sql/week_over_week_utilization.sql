WITH hp AS (
  SELECT hub_id, cmts_id, cable_mac, sg_id, date_trunc('hour', start_time) AS hour_start,
         max(CASE WHEN isnan(scqam_utilization) THEN NULL ELSE scqam_utilization END) AS peak_util,
         max(start_time) AS last_sample
  FROM up_sg_util_facts GROUP BY hub_id, cmts_id, cable_mac, sg_id, date_trunc('hour', start_time)
),
wk AS (
  SELECT hub_id, cmts_id, cable_mac, sg_id, CAST(date_trunc('week', hour_start) AS DATE) AS week_start,
         max(peak_util) AS us_max_util, avg(peak_util) AS us_avg_util,
         count(CASE WHEN peak_util > 80 THEN 1 END) AS us_above_thresh, count(peak_util) AS n
  FROM hp GROUP BY hub_id, cmts_id, cable_mac, sg_id, CAST(date_trunc('week', hour_start) AS DATE)
)
SELECT a.hub_id, a.cmts_id, a.cable_mac, a.sg_id, a.week_start, a.us_avg_util AS avg_util,
       b.us_avg_util AS prev_avg_util, a.us_avg_util - b.us_avg_util AS delta_avg,
       a.us_above_thresh AS above, b.us_above_thresh AS prev_above
FROM wk a JOIN wk b
  ON a.hub_id IS NOT DISTINCT FROM b.hub_id AND a.cmts_id IS NOT DISTINCT FROM b.cmts_id
 AND a.cable_mac IS NOT DISTINCT FROM b.cable_mac AND a.sg_id IS NOT DISTINCT FROM b.sg_id
 AND b.week_start = a.week_start - INTERVAL 7 DAY
