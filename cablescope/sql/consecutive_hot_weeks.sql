WITH hp AS (
  SELECT hub_id, cmts_id, cable_mac, sg_id, date_trunc('hour', start_time) AS hour_start,
         max(CASE WHEN isnan(scqam_utilization) THEN NULL ELSE scqam_utilization END) AS peak_util,
         max(start_time) AS last_sample
  FROM up_sg_util_facts WHERE start_time IS NOT NULL GROUP BY hub_id, cmts_id, cable_mac, sg_id, date_trunc('hour', start_time)
),
wk AS (
  SELECT hub_id, cmts_id, cable_mac, sg_id, CAST(date_trunc('week', hour_start) AS DATE) AS week_start,
         max(peak_util) AS us_max_util, avg(peak_util) AS us_avg_util,
         count(CASE WHEN peak_util > 80 THEN 1 END) AS us_above_thresh, count(peak_util) AS n
  FROM hp GROUP BY hub_id, cmts_id, cable_mac, sg_id, CAST(date_trunc('week', hour_start) AS DATE)
),
hot AS (
  SELECT hub_id, cmts_id, cable_mac, sg_id, week_start,
         CAST(date_diff('day', DATE '1970-01-05', week_start) / 7 AS BIGINT)
           - row_number() OVER (PARTITION BY hub_id, cmts_id, cable_mac, sg_id ORDER BY week_start) AS island
  FROM wk WHERE us_above_thresh > 0
), runs AS (
  SELECT hub_id, cmts_id, cable_mac, sg_id, island, count(*) AS len, max(week_start) AS run_end FROM hot GROUP BY hub_id, cmts_id, cable_mac, sg_id, island
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hub_id, cmts_id, cable_mac, sg_id ORDER BY len DESC, run_end DESC) AS rn,
         sum(len) OVER (PARTITION BY hub_id, cmts_id, cable_mac, sg_id) AS total
  FROM runs
)
SELECT hub_id, cmts_id, cable_mac, sg_id, CAST(len AS INTEGER) AS longest_run, run_end, CAST(total AS INTEGER) AS hot_weeks
FROM ranked WHERE rn = 1
