-- Delivery text lines without exactly eighteen ';'-separated fields.
SELECT file_name, line_no, CAST(length(line) - length(replace(line, ';', '')) + 1 AS INTEGER) AS fields
FROM feed_lines WHERE length(line) - length(replace(line, ';', '')) + 1 <> 18
