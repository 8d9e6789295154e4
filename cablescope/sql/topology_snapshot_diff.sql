WITH maps AS (
  SELECT DISTINCT cmts_id, channel_name, fiber_node, direction, last_update_time AS t FROM channel_to_phy_fiber_node
), snaps AS (
  SELECT t AS snapshot, lag(t) OVER (ORDER BY t) AS previous
  FROM (SELECT DISTINCT last_update_time AS t FROM channel_to_phy_fiber_node WHERE last_update_time IS NOT NULL)
), pairs AS (SELECT * FROM snaps WHERE previous IS NOT NULL),
present AS (SELECT DISTINCT cmts_id, last_update_time AS t FROM channel_to_phy_fiber_node),
both_ AS (
  SELECT p.snapshot, p.previous, a.cmts_id FROM pairs p
  JOIN present a ON a.t = p.snapshot
  JOIN present b ON b.t = p.previous AND a.cmts_id IS NOT DISTINCT FROM b.cmts_id
)
SELECT bo.snapshot, bo.previous, m.cmts_id, m.channel_name, m.fiber_node, m.direction, 'added' AS change
FROM both_ bo JOIN maps m ON m.t = bo.snapshot AND m.cmts_id IS NOT DISTINCT FROM bo.cmts_id
WHERE NOT EXISTS (SELECT 1 FROM maps o WHERE o.t = bo.previous AND o.cmts_id IS NOT DISTINCT FROM m.cmts_id AND o.channel_name IS NOT DISTINCT FROM m.channel_name AND o.fiber_node IS NOT DISTINCT FROM m.fiber_node AND o.direction IS NOT DISTINCT FROM m.direction)
UNION ALL
SELECT bo.snapshot, bo.previous, m.cmts_id, m.channel_name, m.fiber_node, m.direction, 'removed'
FROM both_ bo JOIN maps m ON m.t = bo.previous AND m.cmts_id IS NOT DISTINCT FROM bo.cmts_id
WHERE NOT EXISTS (SELECT 1 FROM maps o WHERE o.t = bo.snapshot AND o.cmts_id IS NOT DISTINCT FROM m.cmts_id AND o.channel_name IS NOT DISTINCT FROM m.channel_name AND o.fiber_node IS NOT DISTINCT FROM m.fiber_node AND o.direction IS NOT DISTINCT FROM m.direction)
