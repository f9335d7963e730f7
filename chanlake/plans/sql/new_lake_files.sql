-- Listed lake files whose exact path is not yet in the raw table.
SELECT file_path, size, modified_at FROM lake_files
WHERE suffix(file_path, '.json')
  AND file_path NOT IN (SELECT file_path FROM raw_messages)
