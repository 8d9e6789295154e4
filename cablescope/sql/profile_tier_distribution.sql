WITH m AS (
  SELECT cmts_id, cable_mac, cm_mac, max(profile_max_bw_down) AS tier_bps
  FROM cm_data_day_facts WHERE ptime = (SELECT max(ptime) FROM cm_data_day_facts)
  GROUP BY cmts_id, cable_mac, cm_mac
)
SELECT cmts_id, cable_mac, tier_bps, count(DISTINCT cm_mac) AS modems
FROM m WHERE cm_mac IS NOT NULL AND tier_bps IS NOT NULL
GROUP BY cmts_id, cable_mac, tier_bps
