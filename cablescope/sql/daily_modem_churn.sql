WITH pr AS (
  SELECT DISTINCT cmts_id, ptime, cm_mac FROM cm_scq_up_day_facts WHERE cm_mac IS NOT NULL
), days AS (SELECT DISTINCT ptime AS day FROM cm_scq_up_day_facts WHERE ptime IS NOT NULL),
ok AS (SELECT CAST(day + INTERVAL 1 DAY AS DATE) AS day FROM days),
tagged AS (
  SELECT cmts_id, ptime AS day, cm_mac, true AS now, false AS before FROM pr
  UNION ALL
  SELECT cmts_id, CAST(ptime + INTERVAL 1 DAY AS DATE), cm_mac, false, true FROM pr
), f AS (
  SELECT cmts_id, day, cm_mac, bool_or(now) AS now, bool_or(before) AS before
  FROM tagged WHERE day IN (SELECT day FROM ok) GROUP BY cmts_id, day, cm_mac
)
SELECT cmts_id, day, count(CASE WHEN now THEN 1 END) AS present,
       count(CASE WHEN now AND NOT before THEN 1 END) AS appeared,
       count(CASE WHEN before AND NOT now THEN 1 END) AS disappeared
FROM f GROUP BY cmts_id, day
