SELECT g.cmts_id, g.cable_mac, g.sg_id,
       (SELECT max(start_time) FROM up_sg_util_facts u
         WHERE u.cmts_id = g.cmts_id AND u.cable_mac = g.cable_mac AND u.sg_id = g.sg_id) AS last_seen
FROM (SELECT DISTINCT cmts_id, cable_mac, sg_id FROM up_channel_config
      WHERE cmts_id IS NOT NULL AND cable_mac IS NOT NULL AND sg_id IS NOT NULL) g
WHERE NOT EXISTS (
  SELECT 1 FROM up_sg_util_facts u
  WHERE u.cmts_id = g.cmts_id AND u.cable_mac = g.cable_mac AND u.sg_id = g.sg_id
    AND u.start_time BETWEEN TIMESTAMP '2026-01-26 06:00:00' - INTERVAL 7 DAY
                         AND TIMESTAMP '2026-01-26 06:00:00')
