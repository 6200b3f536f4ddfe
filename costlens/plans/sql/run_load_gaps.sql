WITH copies_x AS (
  SELECT workspace_id, run_id, fetched_at < TIMESTAMP '2024-07-01 02:00' AS early, rec,
         row_number() OVER (PARTITION BY workspace_id, run_id, fetched_at < TIMESTAMP '2024-07-01 02:00'
                            ORDER BY fetched_at DESC, CAST(rec AS VARCHAR) DESC) AS rn
  FROM run_copies WHERE run_id IS NOT NULL
),
state_x AS (
  SELECT workspace_id, run_id, early, CAST(rec->>'job_id' AS BIGINT) AS job_id, CAST(rec->>'start_time' AS BIGINT) AS start_time,
         nullif(trim(rec->'state'->>'life_cycle_state'), '') AS life_cycle_state,
         nullif(trim(rec->'state'->>'result_state'), '') AS result_state
  FROM copies_x WHERE rn = 1
)
SELECT l.workspace_id, l.run_id, l.job_id, CASE WHEN s.run_id IS NULL THEN 'MISSING' ELSE 'UNFINISHED' END AS gap,
       l.start_time, s.life_cycle_state AS stored_life_cycle_state, l.result_state
FROM state_x l
JOIN (SELECT workspace_id, max(start_time) AS mark FROM state_x WHERE early GROUP BY ALL) m ON m.workspace_id = l.workspace_id
LEFT JOIN state_x s ON s.early AND s.workspace_id = l.workspace_id AND s.run_id = l.run_id
WHERE NOT l.early AND l.start_time < m.mark
  AND (s.run_id IS NULL OR (s.result_state IS NULL AND l.result_state IS NOT NULL))
