-- Image store path of every fetched photo or image document.
WITH labels AS (
    SELECT entity_id,
           coalesce(min(nullif(username, '')), CAST(entity_id AS VARCHAR)) AS label
    FROM message_export GROUP BY entity_id)
SELECT DISTINCT e.entity_id, e.id,
       'images/' || strftime(e.date AT TIME ZONE 'UTC', '%Y-%m-%d') || '/' || l.label || '/'
       || CAST(e.id AS VARCHAR) || '.'
       || CASE WHEN e.media_kind = 'photo' THEN 'jpg'
               ELSE regexp_extract(e.mime_type, '[^/]*$') END AS path
FROM message_export e JOIN labels l USING (entity_id)
WHERE coalesce(e.download_ok, false)
  AND (e.media_kind = 'photo'
       OR (e.media_kind = 'document' AND coalesce(contains(e.mime_type, 'image/'), false)))
