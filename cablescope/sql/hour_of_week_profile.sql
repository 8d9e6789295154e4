WITH hp AS (
  SELECT hub_id, cmts_id, cable_mac, sg_id, date_trunc('hour', start_time) AS hour_start,
         max(CASE WHEN isnan(scqam_utilization) THEN NULL ELSE scqam_utilization END) AS peak_util,
         max(start_time) AS last_sample
  FROM up_sg_util_facts GROUP BY hub_id, cmts_id, cable_mac, sg_id, date_trunc('hour', start_time)
)
SELECT hub_id, cmts_id, cable_mac, sg_id, CAST(isodow(hour_start) AS INTEGER) AS weekday, CAST(hour(hour_start) AS INTEGER) AS hour,
       avg(peak_util) AS avg_peak, max(peak_util) AS max_peak, count(*) AS weeks
FROM hp WHERE peak_util IS NOT NULL
GROUP BY hub_id, cmts_id, cable_mac, sg_id, isodow(hour_start), hour(hour_start)
