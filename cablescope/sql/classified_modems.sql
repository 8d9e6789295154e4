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
),
cl AS (
  SELECT cm_mac, count(*) AS row_count, count(DISTINCT cmts_id) AS cmts_count
  FROM df WHERE cm_mac IS NOT NULL GROUP BY cm_mac HAVING count(*) > 8
),
summ AS (
  SELECT cm_mac, ptime,
         CASE max(CASE channel_status WHEN 'Critical' THEN 3 WHEN 'Warning' THEN 2 ELSE 1 END)
              WHEN 3 THEN 'Critical' WHEN 2 THEN 'Warning' ELSE 'Good' END AS category,
         CASE WHEN bool_or(partial_service IS DISTINCT FROM 'none(0)') THEN 'Present'
              ELSE 'none(0)' END AS partial_service,
         min(channel_name) AS channel_name, max(tx_max) AS tx_max
  FROM chs
  WHERE cm_mac IS NOT NULL AND cm_mac NOT IN (SELECT cm_mac FROM cl)
  GROUP BY cm_mac, ptime
),
st AS (
  SELECT DISTINCT ptime, cm_mac, cmts_id, online_count, reset_counts
  FROM cm_status_day_facts WHERE ptime = DATE '2026-01-25'
), cls AS (
  SELECT s.cm_mac, s.ptime,
         CASE WHEN t.online_count = 0 THEN 'Offline'
              WHEN t.reset_counts > 3 OR s.partial_service = 'Present' THEN 'Critical'
              ELSE s.category END AS category,
         s.partial_service, s.channel_name, s.tx_max, t.cmts_id, t.online_count, t.reset_counts
  FROM summ s LEFT JOIN st t ON s.cm_mac = t.cm_mac AND s.ptime = t.ptime
)
SELECT * FROM cls
