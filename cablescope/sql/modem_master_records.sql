WITH facts AS (
  SELECT lower(cm_mac) AS cm_mac, ptime, cmts_id, NULL::BIGINT AS down, NULL::BIGINT AS up, NULL::BIGINT AS online, NULL::BIGINT AS resets FROM cm_scq_up_day_facts
  UNION ALL SELECT lower(cm_mac), ptime, cmts_id, profile_max_bw_down, profile_max_bw_up, NULL, NULL FROM cm_data_day_facts
  UNION ALL SELECT lower(cm_mac), ptime, cmts_id, NULL, NULL, online_count, reset_counts FROM cm_status_day_facts
), modems AS (
  SELECT cm_mac FROM facts WHERE cm_mac IS NOT NULL UNION SELECT lower(macaddr) FROM cm_attributes WHERE macaddr IS NOT NULL
), days AS (
  SELECT cm_mac, min(ptime) AS first_day, max(ptime) AS last_day, max(ptime) FILTER (online > 0) AS last_online,
         max({'d': ptime, 'v': down}) FILTER (down IS NOT NULL) AS down, max({'d': ptime, 'v': up}) FILTER (up IS NOT NULL) AS up,
         max({'d': ptime, 'v': online}) FILTER (online IS NOT NULL) AS online, max({'d': ptime, 'v': resets}) FILTER (resets IS NOT NULL) AS resets
  FROM facts WHERE ptime IS NOT NULL GROUP BY cm_mac
), places AS (
  SELECT cm_mac, list_sort(list(DISTINCT cmts_id)) AS cmts_ids
  FROM facts JOIN days USING (cm_mac) WHERE ptime = last_day AND cmts_id IS NOT NULL GROUP BY cm_mac
), capabilities AS (
  SELECT lower(macaddr) AS cm_mac, min(lower(base_capability)) AS capability FROM cm_attributes
  WHERE lower(base_capability) IN ('docsis20', 'docsis30', 'docsis31') GROUP BY ALL HAVING count(DISTINCT lower(base_capability)) = 1
)
SELECT cm_mac, first_day, last_day, coalesce(cmts_ids, []) AS cmts_ids, down.v AS profile_down, up.v AS profile_up,
       online.v AS online_count, resets.v AS reset_counts, last_online, capability
FROM modems LEFT JOIN days USING (cm_mac) LEFT JOIN places USING (cm_mac) LEFT JOIN capabilities USING (cm_mac)
