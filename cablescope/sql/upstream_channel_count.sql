SELECT cmts_id, cable_mac, sg_id, count(DISTINCT channel_name) AS uchc
FROM up_channel_config
WHERE cmts_id IS NOT NULL AND cable_mac IS NOT NULL AND sg_id IS NOT NULL
GROUP BY cmts_id, cable_mac, sg_id
