WITH t AS (
  SELECT DISTINCT hub_id, cmts_id, cable_mac, sg_id, start_time FROM up_sg_util_facts WHERE start_time IS NOT NULL
), p AS (
  SELECT *, lag(start_time) OVER (PARTITION BY hub_id, cmts_id, cable_mac, sg_id ORDER BY start_time) AS prev FROM t
)
SELECT hub_id, cmts_id, cable_mac, sg_id, prev AS gap_start, start_time AS gap_end,
       CAST(floor((epoch_us(start_time) - epoch_us(prev)) / 60000000.0) AS BIGINT) AS gap_minutes
FROM p WHERE prev IS NOT NULL AND epoch_us(start_time) - epoch_us(prev) > 30 * 60000000
