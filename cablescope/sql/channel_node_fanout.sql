WITH cur AS (
SELECT cmts_id, channel_name AS ref_chan, fiber_node
FROM channel_to_phy_fiber_node
WHERE direction = 'UP'
  AND last_update_time = (SELECT max(last_update_time) FROM channel_to_phy_fiber_node)
)
SELECT cmts_id, ref_chan, count(DISTINCT fiber_node) AS node_count,
       list_sort(list(DISTINCT fiber_node) FILTER (WHERE fiber_node IS NOT NULL)) AS nodes
FROM cur WHERE fiber_node IS NOT NULL
GROUP BY cmts_id, ref_chan HAVING count(DISTINCT fiber_node) >= 2
