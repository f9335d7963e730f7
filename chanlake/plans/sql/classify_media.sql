-- Each (media_kind, mime_type, download_ok) with its lake media label and row count.
SELECT media_kind, mime_type, download_ok,
       CASE WHEN media_kind IS NULL THEN NULL
            WHEN media_kind = 'photo' THEN
                 CASE WHEN coalesce(download_ok, false) THEN 'photo' ELSE 'photo_download_failed' END
            WHEN media_kind = 'document' AND coalesce(contains(mime_type, 'image/'), false) THEN
                 CASE WHEN coalesce(download_ok, false) THEN 'document_image'
                      ELSE 'document_image_download_failed' END
            WHEN media_kind = 'document' THEN 'document_other'
            ELSE 'other' END AS media,
       count(*) AS rows
FROM message_export
GROUP BY media_kind, mime_type, download_ok
