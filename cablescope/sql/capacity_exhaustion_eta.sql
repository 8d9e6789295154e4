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
f AS (
  SELECT hub_id, cmts_id, cable_mac, sg_id, count(*) AS weeks,
         regr_slope(us_max_util, date_diff('day', DATE '2026-01-05', week_start) / 7.0) AS slope,
         regr_intercept(us_max_util, date_diff('day', DATE '2026-01-05', week_start) / 7.0) AS intercept,
         max(date_diff('day', DATE '2026-01-05', week_start) / 7.0) AS last_x
  FROM wk WHERE us_max_util IS NOT NULL GROUP BY hub_id, cmts_id, cable_mac, sg_id
)
SELECT hub_id, cmts_id, cable_mac, sg_id, weeks, slope, intercept,
       CASE WHEN slope > 1e-9 AND (100 - intercept) / slope < 416000 AND ceil(round((100 - intercept) / slope, 6)) > last_x
            THEN CAST(DATE '2026-01-05' + CAST(7 * ceil(round((100 - intercept) / slope, 6)) AS INTEGER) AS DATE)
       END AS eta_week
FROM f WHERE weeks >= 3
