WITH m AS (
  SELECT DISTINCT cm_mac FROM cm_scq_up_day_facts f
  WHERE cm_mac IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM cm_attributes a WHERE a.macaddr = f.cm_mac)
)
SELECT m.cm_mac,
       EXISTS (SELECT 1 FROM cm_attributes a WHERE lower(a.macaddr) = lower(m.cm_mac)) AS case_match,
       (SELECT min(base_capability) FROM cm_attributes a WHERE lower(a.macaddr) = lower(m.cm_mac))
         AS capability
FROM m
