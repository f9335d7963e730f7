-- Replies whose target id does not exist in the same channel.
SELECT DISTINCT r.entity_id, r.id, r.reply_to.reply_to_msg_id AS reply_to_msg_id
FROM message_export r
WHERE r.reply_to.reply_to_msg_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM message_export m
                  WHERE m.entity_id = r.entity_id AND m.id = r.reply_to.reply_to_msg_id)
