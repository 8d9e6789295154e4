WITH p AS (
  SELECT hub_id, cmts_id, cable_mac, sg_id, date_trunc('hour', start_time) AS hour_start,
         max(CASE WHEN isnan(scqam_utilization) THEN NULL ELSE scqam_utilization END) AS peak_util
  FROM up_sg_util_facts
  WHERE start_time IS NOT NULL
  GROUP BY hub_id, cmts_id, cable_mac, sg_id, date_trunc('hour', start_time)
)
SELECT * FROM p WHERE peak_util > 80
