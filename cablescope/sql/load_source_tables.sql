SELECT 'up_sg_util_facts' AS table_name, CAST(start_time AS DATE) AS day, count(*) AS row_count,
       CAST(sum(CAST(coalesce(isnan(scqam_utilization), false) AS INTEGER)) AS BIGINT) AS nan_nulled
FROM up_sg_util_facts GROUP BY CAST(start_time AS DATE)
UNION ALL
SELECT 'down_sg_util_facts' AS table_name, CAST(start_time AS DATE) AS day, count(*) AS row_count,
       CAST(sum(CAST(coalesce(isnan(scqam_utilization), false) AS INTEGER)) AS BIGINT) AS nan_nulled
FROM down_sg_util_facts GROUP BY CAST(start_time AS DATE)
UNION ALL
SELECT 'up_util_facts' AS table_name, ptime AS day, count(*) AS row_count,
       CAST(sum(CAST(coalesce(isnan(ms_utilization), false) AS INTEGER)) AS BIGINT) AS nan_nulled
FROM up_util_facts GROUP BY ptime
UNION ALL
SELECT 'cm_scq_up_day_facts' AS table_name, ptime AS day, count(*) AS row_count,
       CAST(sum(CAST(coalesce(isnan(cer_max), false) AS INTEGER) + CAST(coalesce(isnan(ccer_max), false) AS INTEGER) + CAST(coalesce(isnan(snr_min), false) AS INTEGER) + CAST(coalesce(isnan(tx_max), false) AS INTEGER)) AS BIGINT) AS nan_nulled
FROM cm_scq_up_day_facts GROUP BY ptime
UNION ALL
SELECT 'cm_data_day_facts' AS table_name, ptime AS day, count(*) AS row_count,
       CAST(sum(0) AS BIGINT) AS nan_nulled
FROM cm_data_day_facts GROUP BY ptime
UNION ALL
SELECT 'cm_status_day_facts' AS table_name, ptime AS day, count(*) AS row_count,
       CAST(sum(0) AS BIGINT) AS nan_nulled
FROM cm_status_day_facts GROUP BY ptime
UNION ALL
SELECT 'cm_attributes' AS table_name, CAST(NULL AS DATE) AS day, count(*) AS row_count,
       CAST(sum(0) AS BIGINT) AS nan_nulled
FROM cm_attributes GROUP BY CAST(NULL AS DATE)
UNION ALL
SELECT 'up_channel_config' AS table_name, CAST(NULL AS DATE) AS day, count(*) AS row_count,
       CAST(sum(0) AS BIGINT) AS nan_nulled
FROM up_channel_config GROUP BY CAST(NULL AS DATE)
UNION ALL
SELECT 'down_channel_config' AS table_name, CAST(NULL AS DATE) AS day, count(*) AS row_count,
       CAST(sum(0) AS BIGINT) AS nan_nulled
FROM down_channel_config GROUP BY CAST(NULL AS DATE)
UNION ALL
SELECT 'channel_to_phy_fiber_node' AS table_name, CAST(last_update_time AS DATE) AS day, count(*) AS row_count,
       CAST(sum(0) AS BIGINT) AS nan_nulled
FROM channel_to_phy_fiber_node GROUP BY CAST(last_update_time AS DATE)
UNION ALL
SELECT 'channel_to_cmts_fiber_node' AS table_name, CAST(NULL AS DATE) AS day, count(*) AS row_count,
       CAST(sum(0) AS BIGINT) AS nan_nulled
FROM channel_to_cmts_fiber_node GROUP BY CAST(NULL AS DATE)
