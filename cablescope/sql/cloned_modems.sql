WITH df AS (
  SELECT DISTINCT ptime, path_2, cmts_id, cm_mac, channel_name,
         CASE WHEN isnan(cer_max) THEN NULL ELSE cer_max END AS cer_max, CASE WHEN isnan(ccer_max) THEN NULL ELSE ccer_max END AS ccer_max,
         CASE WHEN isnan(snr_min) THEN NULL ELSE snr_min END AS snr_min, CASE WHEN isnan(tx_max) THEN NULL ELSE tx_max END AS tx_max,
         partial_service
  FROM cm_scq_up_day_facts WHERE ptime = DATE '2026-01-25'
),
cl AS (
  SELECT cm_mac, count(*) AS row_count, count(DISTINCT cmts_id) AS cmts_count
  FROM df WHERE cm_mac IS NOT NULL GROUP BY cm_mac HAVING count(*) > 8
)
SELECT cm_mac, row_count, cmts_count FROM cl
