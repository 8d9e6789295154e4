WITH r AS (SELECT DISTINCT ptime, cm_mac, cmts_id, online_count, reset_counts FROM cm_status_day_facts)
SELECT cmts_id, ptime, count(DISTINCT cm_mac) AS modems, CAST(sum(reset_counts) AS BIGINT) AS total_resets,
       count(DISTINCT CASE WHEN reset_counts > 3 AND coalesce(online_count <> 0, true) THEN cm_mac END)
         AS over_limit,
       count(DISTINCT CASE WHEN online_count = 0 THEN cm_mac END) AS offline
FROM r GROUP BY cmts_id, ptime
