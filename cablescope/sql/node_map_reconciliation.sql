WITH physical AS (
  SELECT DISTINCT cmts_id, channel_name, fiber_node FROM channel_to_phy_fiber_node p
  WHERE direction = 'UP' AND channel_name IS NOT NULL AND fiber_node IS NOT NULL
    AND last_update_time = (SELECT max(last_update_time) FROM channel_to_phy_fiber_node q WHERE q.cmts_id = p.cmts_id)
), cmts AS (
  SELECT DISTINCT cmts_id, channel_name, fiber_node FROM channel_to_cmts_fiber_node
  WHERE cmts_id IS NOT NULL AND channel_name IS NOT NULL AND fiber_node IS NOT NULL
), sides AS (
  (SELECT *, 'physical' AS found_in FROM (SELECT * FROM physical EXCEPT SELECT * FROM cmts))
  UNION ALL (SELECT *, 'cmts' FROM (SELECT * FROM cmts EXCEPT SELECT * FROM physical))
), nodes AS (
  SELECT 'cmts' AS found_in, cmts_id, channel_name, list(fiber_node ORDER BY fiber_node) AS other_nodes FROM physical GROUP BY ALL
  UNION ALL SELECT 'physical', cmts_id, channel_name, list(fiber_node ORDER BY fiber_node) FROM cmts GROUP BY ALL
), modems AS (
  SELECT cmts_id, channel_name, count(DISTINCT cm_mac) AS modems FROM cm_scq_up_day_facts
  WHERE ptime = (SELECT max(ptime) FROM cm_scq_up_day_facts) GROUP BY ALL
)
SELECT cmts_id, channel_name, fiber_node, found_in, coalesce(other_nodes, []) AS other_nodes, coalesce(modems, 0) AS modems
FROM sides LEFT JOIN nodes USING (found_in, cmts_id, channel_name) LEFT JOIN modems USING (cmts_id, channel_name)
