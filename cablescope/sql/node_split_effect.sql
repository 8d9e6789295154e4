WITH groups AS (
  SELECT DISTINCT cmts_id, cable_mac, sg_id, channel_name FROM up_channel_config
  WHERE cmts_id IS NOT NULL AND cable_mac IS NOT NULL AND sg_id IS NOT NULL
), nodes AS (
  SELECT cmts_id, cable_mac, sg_id, last_update_time AS snapshot, list_sort(list(DISTINCT fiber_node)) AS nodes_after
  FROM channel_to_phy_fiber_node JOIN groups USING (cmts_id, channel_name)
  WHERE direction = 'UP' AND fiber_node IS NOT NULL AND last_update_time IS NOT NULL GROUP BY ALL
), steps AS (
  SELECT *, lag(nodes_after) OVER (PARTITION BY cmts_id, cable_mac, sg_id ORDER BY snapshot) AS nodes_before FROM nodes
), peaks AS (
  SELECT cmts_id, cable_mac, sg_id, CAST(start_time AS DATE) AS day, max(scqam_utilization) AS peak
  FROM up_sg_util_facts WHERE NOT isnan(scqam_utilization) GROUP BY ALL
), measured AS (
  SELECT s.*,
         (SELECT avg(peak) FROM peaks p WHERE p.cmts_id = s.cmts_id AND p.cable_mac = s.cable_mac AND p.sg_id = s.sg_id
            AND day >= CAST(snapshot AS DATE) - 7 AND day < CAST(snapshot AS DATE)) AS util_before,
         (SELECT avg(peak) FROM peaks p WHERE p.cmts_id = s.cmts_id AND p.cable_mac = s.cable_mac AND p.sg_id = s.sg_id
            AND day > CAST(snapshot AS DATE) AND day <= CAST(snapshot AS DATE) + 7) AS util_after
  FROM steps s WHERE nodes_before IS NOT NULL
), usual AS (
  SELECT snapshot, avg(util_after - util_before) AS usual_change FROM measured WHERE nodes_before = nodes_after GROUP BY snapshot
)
SELECT cmts_id, cable_mac, sg_id, snapshot, nodes_before, nodes_after, util_before, util_after, usual_change,
       util_after - util_before - usual_change AS effect
FROM measured LEFT JOIN usual USING (snapshot) WHERE nodes_before <> nodes_after
