WITH df AS (
  SELECT DISTINCT ptime, path_2, cmts_id, cm_mac, channel_name,
         CASE WHEN isnan(cer_max) THEN NULL ELSE cer_max END AS cer_max, CASE WHEN isnan(ccer_max) THEN NULL ELSE ccer_max END AS ccer_max,
         CASE WHEN isnan(snr_min) THEN NULL ELSE snr_min END AS snr_min, CASE WHEN isnan(tx_max) THEN NULL ELSE tx_max END AS tx_max,
         partial_service
  FROM cm_scq_up_day_facts WHERE ptime = DATE '2026-01-25'
),
chs AS (
  SELECT *, CASE WHEN cer_max > 1 OR ccer_max > 50 THEN 'Critical'
                 WHEN cer_max > 0.25 OR ccer_max > 5 THEN 'Warning'
                 ELSE 'Good' END AS channel_status
  FROM df
)
SELECT * FROM chs
