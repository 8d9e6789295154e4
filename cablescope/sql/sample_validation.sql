WITH s AS (
  SELECT 'up_sg_util_facts' AS source, hub_id, cmts_id, cable_mac, sg_id, start_time, scqam_utilization, true AS up FROM up_sg_util_facts
  UNION ALL
  SELECT 'down_sg_util_facts', hub_id, cmts_id, cable_mac, CAST(NULL AS INTEGER), start_time,
         scqam_utilization, false FROM down_sg_util_facts
), r AS (
  SELECT *, CASE
    WHEN hub_id IS NULL OR cmts_id IS NULL OR cable_mac IS NULL OR start_time IS NULL
         OR (up AND sg_id IS NULL) THEN 'null_key'
    WHEN scqam_utilization IS NULL OR isnan(scqam_utilization) THEN 'missing_value'
    WHEN scqam_utilization < 0 OR scqam_utilization > 100 THEN 'out_of_range'
    WHEN cmts_id <> regexp_replace(cmts_id, '^\s+|\s+$', '', 'g')
         OR cable_mac <> regexp_replace(cable_mac, '^\s+|\s+$', '', 'g') THEN 'untrimmed_key'
  END AS reason FROM s
)
SELECT source, reason, hub_id, cmts_id, cable_mac, sg_id, start_time, scqam_utilization FROM r WHERE reason IS NOT NULL
