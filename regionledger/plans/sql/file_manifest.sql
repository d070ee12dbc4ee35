-- Data files of the listing, numbered from 1 in name byte order.
SELECT CAST(row_number() OVER (ORDER BY entry_name) AS INTEGER) AS slot, entry_name AS file_name, size_bytes
FROM source_listing
WHERE entry_type = 'file' AND coalesce(size_bytes, 0) > 0
  AND NOT starts_with(entry_name, '_') AND NOT starts_with(entry_name, '.')
