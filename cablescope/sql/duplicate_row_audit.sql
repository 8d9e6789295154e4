WITH a AS (
SELECT 'up_sg_util_facts' AS table_name, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(max(n) AS BIGINT) AS max_copies
FROM (SELECT count(*) AS n FROM up_sg_util_facts GROUP BY hub_id, cmts_id, cable_mac, sg_id, start_time, scqam_utilization)
UNION ALL
SELECT 'down_sg_util_facts' AS table_name, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(max(n) AS BIGINT) AS max_copies
FROM (SELECT count(*) AS n FROM down_sg_util_facts GROUP BY hub_id, cmts_id, cable_mac, start_time, scqam_utilization)
UNION ALL
SELECT 'up_util_facts' AS table_name, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(max(n) AS BIGINT) AS max_copies
FROM (SELECT count(*) AS n FROM up_util_facts GROUP BY cmts_id, cable_mac, channel_name, ptime, ms_utilization)
UNION ALL
SELECT 'cm_scq_up_day_facts' AS table_name, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(max(n) AS BIGINT) AS max_copies
FROM (SELECT count(*) AS n FROM cm_scq_up_day_facts GROUP BY ptime, path_2, cmts_id, cable_mac, cm_mac, channel_name, cer_max, ccer_max, snr_min, tx_max, partial_service)
UNION ALL
SELECT 'cm_data_day_facts' AS table_name, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(max(n) AS BIGINT) AS max_copies
FROM (SELECT count(*) AS n FROM cm_data_day_facts GROUP BY cmts_id, cable_mac, cm_mac, ptime, profile_max_bw_down, profile_max_bw_up)
UNION ALL
SELECT 'cm_status_day_facts' AS table_name, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(max(n) AS BIGINT) AS max_copies
FROM (SELECT count(*) AS n FROM cm_status_day_facts GROUP BY ptime, cm_mac, cmts_id, online_count, reset_counts)
UNION ALL
SELECT 'cm_attributes' AS table_name, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(max(n) AS BIGINT) AS max_copies
FROM (SELECT count(*) AS n FROM cm_attributes GROUP BY macaddr, base_capability)
UNION ALL
SELECT 'up_channel_config' AS table_name, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(max(n) AS BIGINT) AS max_copies
FROM (SELECT count(*) AS n FROM up_channel_config GROUP BY cmts_id, cable_mac, sg_id, channel_name)
UNION ALL
SELECT 'down_channel_config' AS table_name, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(max(n) AS BIGINT) AS max_copies
FROM (SELECT count(*) AS n FROM down_channel_config GROUP BY cmts_id, cable_mac, channel_name, width)
UNION ALL
SELECT 'channel_to_phy_fiber_node' AS table_name, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(max(n) AS BIGINT) AS max_copies
FROM (SELECT count(*) AS n FROM channel_to_phy_fiber_node GROUP BY cmts_id, channel_name, fiber_node, direction, last_update_time)
UNION ALL
SELECT 'channel_to_cmts_fiber_node' AS table_name, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(max(n) AS BIGINT) AS max_copies
FROM (SELECT count(*) AS n FROM channel_to_cmts_fiber_node GROUP BY cmts_id, channel_name, fiber_node)
)
SELECT table_name, total_rows, distinct_rows, total_rows - distinct_rows AS repeated_rows, max_copies FROM a
