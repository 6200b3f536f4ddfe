SELECT TRY_CAST(rec->>'object_id' AS BIGINT) AS object_id,
       workspace_id,
       nullif(regexp_replace(rec->>'object_type', '^\s+$', ''), '') AS object_type,
       nullif(regexp_replace(rec->>'path', '^\s+$', ''), '') AS path,
       nullif(regexp_replace(rec->>'language', '^\s+$', ''), '') AS language,
       TRY_CAST(rec->>'created_at' AS BIGINT) AS created_at,
       TRY_CAST(rec->>'modified_at' AS BIGINT) AS modified_at,
       fetched_at AS snapshot_time
FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY modified DESC NULLS LAST, fetched_at DESC, CAST(rec AS VARCHAR) DESC) AS rn
      FROM (SELECT p.workspace_id, p.fetched_at, r.rec, TRY_CAST(r.rec->>'object_id' AS BIGINT) AS k,
                   TRY_CAST(r.rec->>'modified_at' AS BIGINT) AS modified,
                   list_filter(string_split(coalesce(r.rec->>'path', ''), '/'), lambda s: s <> '') AS seg,
                   r.rec->>'object_type' AS otype
            FROM pages_ok p, unnest(json_extract(p.body, '$.objects[*]')) AS r(rec)
            WHERE p.path LIKE '%/workspace/list')
      WHERE k IS NOT NULL
        AND ((len(seg) = 1 AND coalesce(otype, '') <> 'DIRECTORY')
             OR (len(seg) = 2 AND seg[1] <> 'Users')
             OR (len(seg) = 3 AND seg[1] = 'Users')))
WHERE rn = 1
