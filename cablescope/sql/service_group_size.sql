SELECT cmts_id, cable_mac, count(DISTINCT sg_id) AS sg_size
FROM up_channel_config GROUP BY cmts_id, cable_mac
