-- Area derived from each stored document's file name against the requested area.
WITH d AS (
    SELECT path, country FROM fetch_responses WHERE status = 200 AND body IS NOT NULL AND length(body) > 0 AND path IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY requested_at DESC, response_id DESC) = 1
), s AS (
    SELECT path, country, regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.xml$', '') AS stem FROM d
)
SELECT path, string_split(stem, '_')[-1] AS path_country, country AS requested_country,
       string_split(stem, '_')[-1] <> country AS mismatch
FROM s
