WITH maps AS (
  SELECT DISTINCT cmts_id, channel_name, fiber_node, direction, last_update_time AS t FROM channel_to_phy_fiber_node WHERE last_update_time IS NOT NULL
), cs AS (
  SELECT cmts_id, t, row_number() OVER (PARTITION BY cmts_id ORDER BY t) AS idx,
         lead(t) OVER (PARTITION BY cmts_id ORDER BY t) AS next_t
  FROM (SELECT DISTINCT cmts_id, t FROM maps)
), ix AS (
  SELECT m.*, cs.idx, cs.next_t,
         cs.idx - row_number() OVER (PARTITION BY m.cmts_id, m.channel_name, m.fiber_node, m.direction
                                     ORDER BY cs.idx) AS island
  FROM maps m JOIN cs ON m.cmts_id IS NOT DISTINCT FROM cs.cmts_id AND m.t = cs.t
)
SELECT cmts_id, channel_name, fiber_node, direction, min(t) AS valid_from, arg_max_null(next_t, idx) AS valid_to, arg_max_null(next_t, idx) IS NULL AS is_current
FROM ix GROUP BY cmts_id, channel_name, fiber_node, direction, island
