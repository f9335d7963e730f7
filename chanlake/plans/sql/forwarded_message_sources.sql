-- Distinct forwarded message ids per (channel, source channel).
SELECT entity_id, fwd_from.from_id.channel_id AS source_channel_id,
       count(DISTINCT id) AS forwards
FROM message_export
WHERE fwd_from.from_id.channel_id IS NOT NULL
GROUP BY 1, 2
