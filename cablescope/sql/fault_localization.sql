WITH df AS (
  SELECT DISTINCT ptime, path_2, cmts_id, cm_mac, channel_name,
         CASE WHEN isnan(cer_max) THEN NULL ELSE cer_max END AS cer_max, CASE WHEN isnan(ccer_max) THEN NULL ELSE ccer_max END AS ccer_max,
         CASE WHEN isnan(snr_min) THEN NULL ELSE snr_min END AS snr_min, CASE WHEN isnan(tx_max) THEN NULL ELSE tx_max END AS tx_max,
         partial_service
  FROM cm_scq_up_day_facts WHERE ptime = DATE '2026-01-25' AND cm_mac IS NOT NULL
), met AS (
  SELECT cmts_id, channel_name, cm_mac, coalesce(bool_or(cer_max > 1 OR ccer_max > 50), false) AS critical
  FROM df
  WHERE cmts_id IS NOT NULL AND channel_name IS NOT NULL
    AND cm_mac NOT IN (SELECT cm_mac FROM df GROUP BY cm_mac HAVING count(*) > 8)
  GROUP BY ALL
), channels AS (
  SELECT cmts_id, channel_name, count(*) AS modems, count(*) FILTER (critical) / count(*) AS share FROM met GROUP BY ALL
), fed AS (
  SELECT m.cm_mac, list(DISTINCT n.fiber_node ORDER BY n.fiber_node) AS nodes
  FROM met m JOIN channel_to_cmts_fiber_node n USING (cmts_id, channel_name)
  WHERE m.critical AND n.fiber_node IS NOT NULL GROUP BY m.cm_mac
), found AS (
  SELECT cm_mac, count(*) AS critical_channels, count(*) FILTER (modems >= 5 AND share >= 0.25) AS faulty_channels, max(share) AS worst_share
  FROM met JOIN channels USING (cmts_id, channel_name) WHERE critical GROUP BY cm_mac
)
SELECT cm_mac, critical_channels, faulty_channels, worst_share,
       CASE WHEN faulty_channels > 0 THEN 'plant' ELSE 'home' END AS scope, coalesce(nodes, []) AS nodes
FROM found LEFT JOIN fed USING (cm_mac)
