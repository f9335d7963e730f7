-- Lake files the loader lists: names ending in '.json', case-sensitive.
SELECT file_path, size, modified_at FROM lake_files WHERE suffix(file_path, '.json')
