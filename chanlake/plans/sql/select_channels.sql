-- Each watch URL resolved to the exported entities whose username it names.
WITH u AS (
    SELECT url_id, url,
           regexp_replace(regexp_extract(regexp_replace(url, '^\s+|\s+$', '', 'g'), '[^/]*$'),
                          '^@', '') AS name
    FROM watch_urls),
names AS (
    SELECT DISTINCT entity_id, lower(username) AS lname FROM message_export
    WHERE username IS NOT NULL AND username <> ''),
usernames AS (
    SELECT entity_id, min(username) AS username FROM message_export
    WHERE username <> '' GROUP BY entity_id)
SELECT DISTINCT u.url_id, u.url, n.entity_id, s.username
FROM u JOIN names n ON lower(u.name) = n.lname AND u.name <> ''
JOIN usernames s ON s.entity_id = n.entity_id
