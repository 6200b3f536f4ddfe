SELECT DISTINCT source_url, nullif(regexp_extract(source_url, '^https://ws-([0-9]+)', 1), '') AS workspace_id
FROM api_pages
