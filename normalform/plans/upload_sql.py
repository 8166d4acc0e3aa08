"""Reference SQL (DuckDB) for the upload jobs that SQL can state directly."""

UPLOAD_TEXT_LINES_SQL = r"""
SELECT upload_id, line_no, regexp_replace(line, '\r$', '') AS line
FROM (SELECT DISTINCT upload_id, line_no, line FROM upload_lines)
"""
