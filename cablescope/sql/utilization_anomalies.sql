WITH hp AS (
  SELECT hub_id, cmts_id, cable_mac, sg_id, date_trunc('hour', start_time) AS hour_start,
         max(CASE WHEN isnan(scqam_utilization) THEN NULL ELSE scqam_utilization END) AS peak_util,
         max(start_time) AS last_sample
  FROM up_sg_util_facts GROUP BY hub_id, cmts_id, cable_mac, sg_id, date_trunc('hour', start_time)
),
s AS (
  SELECT *, avg(peak_util) OVER (PARTITION BY hub_id, cmts_id, cable_mac, sg_id, hour(hour_start)) AS expected,
         stddev_pop(peak_util) OVER (PARTITION BY hub_id, cmts_id, cable_mac, sg_id, hour(hour_start)) AS sd
  FROM hp WHERE peak_util IS NOT NULL
)
SELECT hub_id, cmts_id, cable_mac, sg_id, hour_start, peak_util, expected, (peak_util - expected) / sd AS z_score
FROM s WHERE sd > 0 AND abs(peak_util - expected) > 3 * sd
