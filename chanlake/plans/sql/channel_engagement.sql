-- Reply counters per channel over distinct messages.
WITH m AS (
    SELECT entity_id, id, bool_or(replies IS NOT NULL) AS has_info,
           max(replies.replies) AS n
    FROM message_export GROUP BY entity_id, id)
SELECT entity_id, count(*) AS messages,
       count(*) FILTER (WHERE has_info) AS with_replies_info,
       coalesce(sum(n) FILTER (WHERE has_info), 0) AS total_replies,
       max(n) FILTER (WHERE has_info) AS max_replies
FROM m GROUP BY entity_id
