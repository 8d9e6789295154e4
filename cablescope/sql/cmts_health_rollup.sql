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
),
nm AS (SELECT DISTINCT cmts_id, channel_name, fiber_node FROM channel_to_cmts_fiber_node),
mapped AS (
  SELECT c.cm_mac, c.category, c.cmts_id, n.fiber_node
  FROM cls c LEFT JOIN nm n
    ON c.cmts_id IS NOT DISTINCT FROM n.cmts_id AND c.channel_name IS NOT DISTINCT FROM n.channel_name
), wr AS (
  SELECT cm_mac, max(CASE category WHEN 'Critical' THEN 4 WHEN 'Warning' THEN 3
                                   WHEN 'Offline' THEN 2 ELSE 1 END) AS r
  FROM cls GROUP BY cm_mac
), worst AS (
  SELECT DISTINCT m.cm_mac, m.fiber_node, m.cmts_id,
         CASE w.r WHEN 4 THEN 'Critical' WHEN 3 THEN 'Warning' WHEN 2 THEN 'Offline' ELSE 'Good' END
           AS category
  FROM mapped m JOIN wr w ON m.cm_mac = w.cm_mac
),
nc AS (
  SELECT fiber_node, cmts_id,
         count(CASE WHEN category = 'Good' THEN 1 END) AS good,
         count(CASE WHEN category = 'Warning' THEN 1 END) AS warning,
         count(CASE WHEN category = 'Critical' THEN 1 END) AS critical,
         count(CASE WHEN category = 'Offline' THEN 1 END) AS offline,
         count(*) AS total_modems
  FROM worst WHERE fiber_node IS NOT NULL AND cmts_id IS NOT NULL
  GROUP BY fiber_node, cmts_id
),
sc AS (
  SELECT nc.*, CAST(critical AS DOUBLE) / total_modems AS critical_rate,
         CAST(warning AS DOUBLE) / total_modems AS warning_rate,
         (critical + warning) * (CAST(total_modems AS DOUBLE) / (SELECT max(total_modems) FROM nc))
           AS node_size_amplified
  FROM nc
), rep AS (
  SELECT *, greatest(0.0, least(100.0, 100.0 - 45.0 * critical_rate - 25.0 * warning_rate
                                       - 30.0 * (node_size_amplified / total_modems))) AS health_score
  FROM sc
), ranked AS (
  SELECT fiber_node, cmts_id, good, warning, critical, offline, total_modems, critical_rate,
         warning_rate, node_size_amplified, health_score,
         CAST(row_number() OVER (ORDER BY health_score, fiber_node, cmts_id) AS INTEGER)
           AS attention_priority
  FROM rep
)
SELECT cmts_id, count(*) AS nodes, CAST(sum(good) AS BIGINT) AS good,
       CAST(sum(warning) AS BIGINT) AS warning, CAST(sum(critical) AS BIGINT) AS critical,
       CAST(sum(offline) AS BIGINT) AS offline, CAST(sum(total_modems) AS BIGINT) AS total_modems,
       avg(health_score) AS avg_score, min(attention_priority) AS worst_priority
FROM ranked GROUP BY cmts_id
