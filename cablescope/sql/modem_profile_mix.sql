WITH m AS (
  SELECT cmts_id, cable_mac, cm_mac, max(profile_max_bw_down) AS d, max(profile_max_bw_up) AS u
  FROM cm_data_day_facts
  WHERE ptime = (SELECT max(ptime) FROM cm_data_day_facts)
  GROUP BY cmts_id, cable_mac, cm_mac
)
SELECT cmts_id, cable_mac, avg(d) AS ds_avg_profile, avg(u) AS us_avg_profile, count(*) AS cm_count
FROM m GROUP BY cmts_id, cable_mac
