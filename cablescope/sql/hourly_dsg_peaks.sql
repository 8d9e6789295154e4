SELECT hub_id, cmts_id, cable_mac, date_trunc('hour', start_time) AS hour_start,
       max(CASE WHEN isnan(scqam_utilization) THEN NULL ELSE scqam_utilization END) AS peak_util,
       max(start_time) AS last_sample, count(*) AS sample_count
FROM down_sg_util_facts
GROUP BY hub_id, cmts_id, cable_mac, date_trunc('hour', start_time)
