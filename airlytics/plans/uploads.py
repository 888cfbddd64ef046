"""Jobs that ingest the stations' daily CSV uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlytics import schema as S
from airlytics.operators import uploads as U
from airlytics.sources import tables
from airlytics.storage import table_location, write_table


def classified_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every landed upload line with its status, reason and parsed values."""
    return U.classify_lines(tables.csv_uploads(spark, base), tables.stations(spark, base))


def ingest_csv_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Parse every landed line, store the quarantined lines with their reason, and store and
    return the typed readings: one row per station and hour from its first delivery.

    Both tables are rewritten whole from the landed lines, so a rerun or a restart after a
    stop leaves exactly the same rows.
    """
    classified = classified_lines(spark, base)
    write_table(U.quarantine(classified), table_location(spark, "upload_quarantine", base))
    return write_table(U.typed_readings(classified),
                       table_location(spark, "upload_readings", base))


def csv_upload_quarantine_report(spark: SparkSession, base: str) -> DataFrame:
    """Per uploaded file: lines, skipped, quarantined, parsed and kept lines."""
    return U.file_report(classified_lines(spark, base))


# White space that is trimmed from a field, in SQL.
BLANKS = "concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))"


def classified_sql(source: str = "csv_uploads") -> str:
    """Tables `classified` and `ranked` (rn = 1: the line kept) over the lines of `source`."""
    vals = []
    oks = []
    for i, m in enumerate(S.MEASURES, start=2):
        v = f"trim(flds[{i}], {BLANKS})"
        vals.append(f"CASE WHEN regexp_full_match({v}, '{U.NUMBER_PATTERN}') "
                    f"THEN CAST({v} AS DOUBLE) END AS {m}")
        oks.append(f"(lower({v}) IN ('', 'na', 'nan', 'n/a') "
                   f"OR regexp_full_match({v}, '{U.NUMBER_PATTERN}'))")
    return f"""
lines AS (SELECT DISTINCT ON (file_name, line_no) * FROM {source}),
texts AS (
  SELECT l.*, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS txt, s.station_id
  FROM lines l LEFT JOIN stations s
    ON s.station_code = regexp_extract(l.file_name, '(ST[0-9]{{4}})', 1)),
parsed AS (
  SELECT *, string_split(txt, ',') AS flds FROM texts),
typed AS (
  SELECT file_name, line_no, line, landed_at, station_id, txt, flds,
         CASE WHEN regexp_full_match(trim(flds[1], {BLANKS}), '{U.TIME_PATTERN}')
              THEN try_strptime(trim(flds[1], {BLANKS}), '%Y-%m-%d %H:%M:%S') END AS datetime,
         {', '.join(vals)}, {' AND '.join(oks)} AS values_ok
  FROM parsed),
classified AS (
  SELECT *,
    CASE WHEN station_id IS NULL THEN 'bad'
         WHEN txt = '' OR starts_with(txt, '#')
              OR (line_no = 1 AND lower(regexp_replace(regexp_replace(txt, '^' || chr(65279), ''),
                                                       '\\s', '', 'g')) = '{U.HEADER}')
         THEN 'skipped'
         WHEN station_id IS NULL OR len(flds) <> 11 OR datetime IS NULL OR NOT values_ok THEN 'bad'
         ELSE 'good' END AS status
  FROM typed),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, datetime
                               ORDER BY landed_at, file_name, line_no) AS rn
  FROM classified WHERE status = 'good')"""


INGEST_CSV_UPLOADS_SQL = "WITH " + classified_sql().strip() + """
SELECT station_id, datetime, pm25, pm10, no2, co, so2, o3, temp, rh, wind, rain, file_name, line_no
FROM ranked WHERE rn = 1"""

CSV_UPLOAD_QUARANTINE_REPORT_SQL = "WITH " + classified_sql().strip() + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE status = 'skipped') AS skipped_lines,
       count(*) FILTER (WHERE status = 'bad') AS bad_lines,
       count(*) FILTER (WHERE status = 'good') AS good_lines,
       (SELECT count(*) FROM ranked r WHERE r.rn = 1 AND r.file_name = c.file_name) AS kept_lines
FROM classified c GROUP BY file_name"""
