SELECT cmts_id, cable_mac, count(channel_name) AS channel_count
FROM down_channel_config WHERE width = 6000000
GROUP BY cmts_id, cable_mac
