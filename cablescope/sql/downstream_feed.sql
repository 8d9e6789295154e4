SELECT sha256(to_json([hub_id, cmts_id, cable_mac, CAST(start_time AS VARCHAR)])) AS doc_id,
       strftime(start_time, '%Y-%m-%dT%H:%M:%SZ') AS "@timestamp",
       hub_id,
       cmts_id || ' ' || cable_mac AS G_DSG,
       CASE WHEN isnan(scqam_utilization) THEN NULL ELSE scqam_utilization END AS scqam_utilization
FROM down_sg_util_facts
WHERE start_time BETWEEN (SELECT max(start_time) FROM down_sg_util_facts) - INTERVAL 14 MINUTE
                     AND (SELECT max(start_time) FROM down_sg_util_facts)
