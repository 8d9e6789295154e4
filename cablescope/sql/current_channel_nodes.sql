SELECT cmts_id, channel_name AS ref_chan, fiber_node
FROM channel_to_phy_fiber_node
WHERE direction = 'UP'
  AND last_update_time = (SELECT max(last_update_time) FROM channel_to_phy_fiber_node)
