SELECT slide_id, entry_id, coalesce(process, 1) AS process, coalesce(status, 'tbp') AS status FROM current_entries
