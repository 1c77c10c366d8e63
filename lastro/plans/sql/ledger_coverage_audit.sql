-- needs: typed_entries, ledger_routing
SELECT e.user_id, export_file, count(*) AS entries, count(reason) AS invalid_entries,
       count(*) FILTER (bucket NOT LIKE 'manual%' AND bucket <> 'remaining_records') AS resolved_entries,
       count(*) FILTER (bucket LIKE 'manual%' OR bucket = 'remaining_records') AS review_entries,
       count(r.line_id) - count(bucket) AS lost_entries, count(DISTINCT r.event_id) AS event_count
FROM typed_entries e LEFT JOIN ledger_routing r ON r.line_id = e.line_id
GROUP BY ALL
