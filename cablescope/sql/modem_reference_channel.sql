SELECT cmts_id, cable_mac, cm_mac, min(channel_name) AS ref_chan
FROM cm_scq_up_day_facts GROUP BY cmts_id, cable_mac, cm_mac
