-- Channel name encoded in each distinct raw file path.
SELECT DISTINCT file_path,
       coalesce(
           nullif(regexp_extract(file_path,
                  '(?:^|[/\\])\d{4}-\d{2}-\d{2}[/\\]([^/\\]+)_\d{4}-\d{2}-\d{2}\.json$', 1), ''),
           nullif(regexp_extract(file_path, '/channel_name=([^/]+)/', 1), '')) AS channel_name
FROM raw_messages
