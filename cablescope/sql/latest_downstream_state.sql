WITH s AS (
  SELECT hub_id, cmts_id, cable_mac, start_time,
         CASE WHEN isnan(scqam_utilization) THEN NULL ELSE scqam_utilization END AS u
  FROM down_sg_util_facts
), g AS (
  SELECT hub_id, cmts_id, cable_mac, max(start_time) AS last_time, count(*) AS samples
  FROM s GROUP BY hub_id, cmts_id, cable_mac
)
SELECT g.hub_id, g.cmts_id, g.cable_mac, g.last_time,
       (SELECT max(s.u) FROM s
         WHERE s.hub_id IS NOT DISTINCT FROM g.hub_id AND s.cmts_id IS NOT DISTINCT FROM g.cmts_id
           AND s.cable_mac IS NOT DISTINCT FROM g.cable_mac AND s.start_time = g.last_time) AS last_util,
       g.samples
FROM g
