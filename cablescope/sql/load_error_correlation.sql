WITH load AS (
  SELECT cmts_id, cable_mac, sg_id, CAST(start_time AS DATE) AS day, max(scqam_utilization) AS util
  FROM up_sg_util_facts
  WHERE NOT isnan(scqam_utilization) AND start_time IS NOT NULL AND cmts_id IS NOT NULL AND cable_mac IS NOT NULL AND sg_id IS NOT NULL
  GROUP BY ALL
), df AS (
  SELECT DISTINCT ptime, path_2, cmts_id, cm_mac, channel_name,
         CASE WHEN isnan(cer_max) THEN NULL ELSE cer_max END AS cer_max, CASE WHEN isnan(ccer_max) THEN NULL ELSE ccer_max END AS ccer_max,
         CASE WHEN isnan(snr_min) THEN NULL ELSE snr_min END AS snr_min, CASE WHEN isnan(tx_max) THEN NULL ELSE tx_max END AS tx_max,
         partial_service
  FROM cm_scq_up_day_facts
), errors AS (
  SELECT c.cmts_id, c.cable_mac, c.sg_id, df.ptime AS day,
         count(*) FILTER (cer_max > 0.25 OR ccer_max > 5) / count(*) AS impaired
  FROM df JOIN (SELECT DISTINCT * FROM up_channel_config) c ON df.cmts_id = c.cmts_id AND df.channel_name = c.channel_name
  GROUP BY ALL
)
SELECT cmts_id, cable_mac, sg_id, count(*) AS days, avg(util) AS avg_util, avg(impaired) AS avg_impaired,
       CASE WHEN min(util) < max(util) AND min(impaired) < max(impaired) THEN corr(util, impaired) END AS correlation
FROM load JOIN errors USING (cmts_id, cable_mac, sg_id, day)
GROUP BY cmts_id, cable_mac, sg_id HAVING count(*) >= 3
