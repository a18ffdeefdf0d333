-- Each line of a release file as a map from header name to cell.
WITH lines AS (
    SELECT file_id, agency, release_id, published_at, file_name,
           unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n') AS parts FROM schedule_files)
), split AS (
    SELECT *, [nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
               FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM lines WHERE line <> ''
)
SELECT r.agency, r.release_id, r.published_at, r.file_name,
       map(h.cells, list_resize(r.cells, len(h.cells))) AS cell
FROM split r JOIN split h ON h.file_id = r.file_id AND h.line_no = 1 AND r.line_no > 1
