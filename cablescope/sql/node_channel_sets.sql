WITH sets AS (
  SELECT fiber_node, cmts_id,
         coalesce(list_sort(list(DISTINCT channel_name) FILTER (WHERE channel_name IS NOT NULL)),
                  []::VARCHAR[]) AS channels
  FROM channel_to_cmts_fiber_node
  WHERE fiber_node IS NOT NULL AND cmts_id IS NOT NULL
  GROUP BY fiber_node, cmts_id
)
SELECT fiber_node, cmts_id, channels FROM sets
