WITH hours AS (
  SELECT trim(cmts_id) AS cmts_id, cable_mac, sg_id, date_trunc('hour', start_time) AS hour_start, max(scqam_utilization) AS peak
  FROM up_sg_util_facts
  WHERE start_time IS NOT NULL AND cmts_id IS NOT NULL AND cable_mac IS NOT NULL AND sg_id IS NOT NULL
    AND NOT isnan(scqam_utilization) AND scqam_utilization BETWEEN 0 AND 100
  GROUP BY ALL
), series AS (
  SELECT cmts_id, cable_mac, sg_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
  FROM hours GROUP BY cmts_id, cable_mac, sg_id
), usual AS (
  SELECT cmts_id, cable_mac, sg_id, isodow(hour_start) AS d, hour(hour_start) AS h, avg(peak) AS usual FROM hours GROUP BY ALL
), around AS (
  SELECT s.*, peak,
         last_value(CASE WHEN peak IS NOT NULL THEN {'t': s.hour_start, 'v': peak} END IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING) AS before,
         first_value(CASE WHEN peak IS NOT NULL THEN {'t': s.hour_start, 'v': peak} END IGNORE NULLS)
           OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS after
  FROM series s LEFT JOIN hours USING (cmts_id, cable_mac, sg_id, hour_start)
  WINDOW w AS (PARTITION BY s.cmts_id, s.cable_mac, s.sg_id ORDER BY s.hour_start)
), gaps AS (
  SELECT *, date_diff('hour', before.t, after.t) AS span FROM around
)
SELECT g.cmts_id, g.cable_mac, g.sg_id, hour_start,
       CASE WHEN peak IS NOT NULL THEN peak
            WHEN span <= 4 THEN before.v + (after.v - before.v) * date_diff('hour', before.t, hour_start) / span
            ELSE usual END AS load,
       CASE WHEN peak IS NOT NULL THEN 'measured' WHEN span <= 4 THEN 'interpolated'
            WHEN usual IS NOT NULL THEN 'usual' ELSE 'missing' END AS source
FROM gaps g LEFT JOIN usual u ON g.cmts_id = u.cmts_id AND g.cable_mac = u.cable_mac AND g.sg_id = u.sg_id
  AND isodow(hour_start) = d AND hour(hour_start) = h
