WITH r AS (
  SELECT DISTINCT * FROM down_channel_config WHERE channel_name IS NOT NULL AND width IS NOT NULL
)
SELECT cmts_id, cable_mac,
       count(CASE WHEN width <= 8000000 THEN 1 END) AS narrow_channels,
       CAST(coalesce(sum(CASE WHEN width <= 8000000 THEN width END), 0) AS BIGINT) AS narrow_hz,
       count(CASE WHEN width > 8000000 THEN 1 END) AS wide_channels,
       CAST(coalesce(sum(CASE WHEN width > 8000000 THEN width END), 0) AS BIGINT) AS wide_hz,
       CAST(coalesce(sum(width), 0) AS BIGINT) AS total_hz
FROM r GROUP BY cmts_id, cable_mac
