WITH rows AS (
  SELECT 'up_sg_util_facts' AS table_name, trim(cmts_id) AS cmts_id, CAST(start_time AS DATE) AS day FROM (SELECT DISTINCT * FROM up_sg_util_facts)
  UNION ALL SELECT 'down_sg_util_facts' AS table_name, trim(cmts_id) AS cmts_id, CAST(start_time AS DATE) AS day FROM (SELECT DISTINCT * FROM down_sg_util_facts)
  UNION ALL SELECT 'up_util_facts' AS table_name, trim(cmts_id) AS cmts_id, ptime AS day FROM (SELECT DISTINCT * FROM up_util_facts)
  UNION ALL SELECT 'cm_scq_up_day_facts' AS table_name, trim(cmts_id) AS cmts_id, ptime AS day FROM (SELECT DISTINCT * FROM cm_scq_up_day_facts)
  UNION ALL SELECT 'cm_data_day_facts' AS table_name, trim(cmts_id) AS cmts_id, ptime AS day FROM (SELECT DISTINCT * FROM cm_data_day_facts)
  UNION ALL SELECT 'cm_status_day_facts' AS table_name, trim(cmts_id) AS cmts_id, ptime AS day FROM (SELECT DISTINCT * FROM cm_status_day_facts)
), counts AS (
  SELECT table_name, cmts_id, day, count(*) AS n FROM rows
  WHERE cmts_id IS NOT NULL AND day BETWEEN DATE '2026-01-18' AND DATE '2026-01-25' GROUP BY ALL
), days AS (
  SELECT table_name, cmts_id, CAST(d.day AS DATE) AS day
  FROM (SELECT DISTINCT table_name, cmts_id FROM counts), generate_series(DATE '2026-01-18', DATE '2026-01-25', INTERVAL 1 DAY) d(day)
), figures AS (
  SELECT table_name, cmts_id, coalesce(max(n) FILTER (day = DATE '2026-01-25'), 0) AS rows_on_day,
         CAST(median(coalesce(n, 0)) FILTER (day < DATE '2026-01-25') AS BIGINT) AS usual_rows
  FROM days LEFT JOIN counts USING (table_name, cmts_id, day) GROUP BY ALL
)
SELECT *, CASE WHEN rows_on_day = 0 THEN 'missing' WHEN rows_on_day < usual_rows / 2 THEN 'partial' ELSE 'ok' END AS status FROM figures
