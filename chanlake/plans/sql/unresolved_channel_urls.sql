-- Watch URLs whose channel name matches no exported username (case ignored).
WITH u AS (
    SELECT url_id, url,
           regexp_replace(regexp_extract(regexp_replace(url, '^\s+|\s+$', '', 'g'), '[^/]*$'),
                          '^@', '') AS name
    FROM watch_urls),
known AS (
    SELECT DISTINCT lower(username) AS lname FROM message_export
    WHERE username IS NOT NULL AND username <> '')
SELECT url_id, url, name FROM u WHERE lower(name) NOT IN (SELECT lname FROM known)
