"""DuckDB reference queries for the jobs in :mod:`ingest`."""

from earshot.plans.inputs_sql import signup_day

# Unicode code points for Windows-1252 bytes 1 to 255, with U+FFFD for undefined bytes.
_CODE_POINTS = [
    ord(char) for char in bytes(range(1, 256)).decode("windows-1252", "replace")
]

CHECKED_LINES = f"""
WITH decoded AS (
    SELECT *, coalesce(array_to_string([
               chr(coalesce({_CODE_POINTS}[('0x' || byte)::INT], 0))
               FOR byte IN regexp_extract_all(hex(raw_line), '..')], ''), '') || ',' AS line
    FROM listen_lines),
split AS (
    SELECT *, [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM decoded),
checked AS (
    SELECT *, {signup_day("f[9]")} AS signup_day,
           CASE WHEN line_no = 1 THEN 'header'
                WHEN line = ',' THEN 'blank'
                WHEN contains(line, chr(65533)) THEN 'encoding'
                WHEN NOT regexp_full_match(line, '(("([^"]|"")*"|[^",]*),){{9}}') THEN 'structure'
                WHEN NOT (regexp_full_match(coalesce(f[1], ''), '-?[0-9]{{1,18}}')
                      AND regexp_full_match(coalesce(f[5], '0'), '-?[0-9]{{1,18}}')
                      AND regexp_full_match(coalesce(f[7], '0'), '-?[0-9]+([.][0-9]+)?'))
                     THEN 'number'
                WHEN signup_day IS NULL THEN 'date'
                ELSE 'accepted' END AS outcome
    FROM split),
accepted AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS row_id, f[2] AS user_id, f[3] AS artist_id, f[4] AS artist,
           TRY_CAST(f[5] AS BIGINT) AS plays, f[6] AS gender, TRY_CAST(f[7] AS DOUBLE) AS age,
           f[8] AS country, signup_day, strftime(signup_day, '%Y%m%d')::INT AS signup_key
    FROM checked WHERE outcome = 'accepted')"""

INGEST_LISTEN_CSV = f"{CHECKED_LINES} SELECT * FROM accepted"

CSV_REJECT_COUNTS = f"""{CHECKED_LINES}
SELECT file_name, outcome, count(*) AS n_lines FROM checked GROUP BY ALL"""
