WITH m AS (
  SELECT cmts_id, cable_mac, ptime, cm_mac,
         bool_or(partial_service IS NOT NULL AND partial_service <> 'none(0)') AS partial,
         bool_or(partial_service IS NULL) AS unknown
  FROM cm_scq_up_day_facts GROUP BY cmts_id, cable_mac, ptime, cm_mac
)
SELECT cmts_id, cable_mac, ptime, count(cm_mac) AS modems,
       count(CASE WHEN cm_mac IS NOT NULL AND partial THEN 1 END) AS partial,
       count(CASE WHEN cm_mac IS NOT NULL AND unknown AND NOT partial THEN 1 END) AS unknown
FROM m GROUP BY cmts_id, cable_mac, ptime
