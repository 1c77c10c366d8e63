-- Every data row of every upload: its `cells`, its file's `header`, and `cell` by header name.
WITH lines AS (
    SELECT file_id, user_id, kind, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no,
           if(kind IN ('withdrawals', 'corrected_swaps', 'reviewed_ids'), ';', ',') AS sep
    FROM (SELECT *, [line FOR line IN regexp_split_to_array(
                        regexp_replace(body, '^' || chr(65279), ''), '\r?\n') IF line <> ''] AS texts
          FROM export_files)
), split AS (
    SELECT *, [if(c LIKE '"%', replace(c[2:-2], '""', '"'), c) FOR c IN regexp_extract_all(
                  line || sep, '("(?:[^"]|"")*"|[^' || sep || ']*)' || sep, 1)] AS cells
    FROM lines
)
SELECT r.file_id, (r.line_no - if(r.kind = 'legacy_trades', 0, 1))::INT AS row_no, r.user_id, r.kind,
       r.cells, h.cells AS header,
       map_from_entries([(name, nullif(r.cells[list_position(h.cells, name)], ''))
                         FOR name IN list_distinct(h.cells)]) AS cell
FROM split r JOIN split h ON h.file_id = r.file_id AND h.line_no = 1
WHERE r.line_no > 1 OR r.kind = 'legacy_trades'
