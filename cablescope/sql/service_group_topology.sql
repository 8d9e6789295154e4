SELECT c.cmts_id, c.cable_mac, c.sg_id, min(c.channel_name) AS ref_chan,
       count(c.channel_name) AS uchc, min(p.fiber_node) AS fiber_node
FROM up_channel_config c
JOIN channel_to_phy_fiber_node p
  ON c.cmts_id = p.cmts_id AND c.channel_name = p.channel_name AND p.direction = 'UP'
GROUP BY c.cmts_id, c.cable_mac, c.sg_id
