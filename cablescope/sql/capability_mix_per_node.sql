WITH p AS (
  SELECT DISTINCT n.fiber_node, f.cmts_id, f.cm_mac
  FROM cm_scq_up_day_facts f
  JOIN channel_to_cmts_fiber_node n ON f.cmts_id = n.cmts_id AND f.channel_name = n.channel_name
  WHERE f.ptime = DATE '2026-01-25' AND n.fiber_node IS NOT NULL
), q AS (
  SELECT p.*, a.base_capability, a.macaddr FROM p LEFT JOIN cm_attributes a ON a.macaddr = p.cm_mac
), flags AS (
  SELECT fiber_node, cmts_id, cm_mac,
         bool_or(base_capability = 'docsis20') AS d20, bool_or(base_capability = 'docsis30') AS d30,
         bool_or(base_capability = 'docsis31') AS d31
  FROM q GROUP BY fiber_node, cmts_id, cm_mac
)
SELECT fiber_node, cmts_id, count(cm_mac) AS modems,
       count(CASE WHEN d20 AND cm_mac IS NOT NULL THEN 1 END) AS docsis20,
       count(CASE WHEN d30 AND cm_mac IS NOT NULL THEN 1 END) AS docsis30,
       count(CASE WHEN d31 AND cm_mac IS NOT NULL THEN 1 END) AS docsis31,
       count(CASE WHEN cm_mac IS NOT NULL AND NOT (coalesce(d20, false) OR coalesce(d30, false)
                  OR coalesce(d31, false)) THEN 1 END) AS unknown
FROM flags GROUP BY fiber_node, cmts_id
