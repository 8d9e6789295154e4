WITH sets AS (
  SELECT fiber_node, cmts_id,
         coalesce(list_sort(list(DISTINCT channel_name) FILTER (WHERE channel_name IS NOT NULL)),
                  []::VARCHAR[]) AS channels
  FROM channel_to_cmts_fiber_node
  WHERE fiber_node IS NOT NULL AND cmts_id IS NOT NULL
  GROUP BY fiber_node, cmts_id
),
c AS (
  SELECT fiber_node, count(DISTINCT cmts_id) AS unique_cmts_ids
  FROM channel_to_cmts_fiber_node WHERE fiber_node IS NOT NULL GROUP BY fiber_node
), s AS (
  SELECT fiber_node, count(DISTINCT to_json(channels)) AS unique_channel_sets FROM sets GROUP BY fiber_node
)
SELECT c.fiber_node, c.unique_cmts_ids, coalesce(s.unique_channel_sets, 0) AS unique_channel_sets
FROM c LEFT JOIN s ON c.fiber_node = s.fiber_node
WHERE c.unique_cmts_ids > 1 OR coalesce(s.unique_channel_sets, 0) > 1
