-- Per entity: the smallest non-empty username, else the id as text.
SELECT entity_id,
       coalesce(min(nullif(username, '')), CAST(entity_id AS VARCHAR)) AS channel_name
FROM message_export
GROUP BY entity_id
