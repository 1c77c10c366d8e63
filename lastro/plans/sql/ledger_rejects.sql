-- needs: typed_entries
SELECT line_id, user_id, export_file, event_id AS utc_time, change_text AS coin_change, reason
FROM typed_entries
WHERE reason IS NOT NULL
