"""Parsing stations' uploaded daily CSV files, line by line, with a declared schema.

Each landed line is classified as skipped (blank, comment or header), bad (quarantined with
a reason) or good (parsed into typed columns). The rules:

- the file's station is the STnnnn in its name, matched to a station code; a file with no
  known station has only bad lines;
- a line loses a trailing carriage return and surrounding white space; line 1 is the
  header when, without a leading byte-order mark and spaces, it equals the column names
  (any case);
- a good line has exactly eleven comma-separated fields: a real time in the form
  yyyy-MM-dd HH:mm:ss, then ten values that are empty, NA, nan or n/a (any case; all
  missing) or a decimal number, kept as written (missing codes included).

Parsing is narrow column work per line; only picking the first delivery of each
(station, hour) shuffles, keyed by station and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlytics import schema as S
from airlytics.operators.current import survivor_per_key

# Column names of an uploaded file's header line, in order.
HEADER = "datetime,pm25,pm10,no2,co,so2,o3,temp,rh,wind,rain"
FIELD_COUNT = 11
# Field texts that mean "no value" (compared in lower case).
MISSING_TEXTS = ("", "na", "nan", "n/a")
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])$"
STATION_PATTERN = r"(ST[0-9]{4})"

# Reasons recorded for quarantined lines.
REASON_STATION = "unknown station"
REASON_FIELDS = "expected 11 fields"
REASON_TIME = "bad datetime"
REASON_NUMBER = "bad number"

UPLOAD_COLUMNS: tuple[str, ...] = ("station_id", "datetime", *S.MEASURES, "file_name",
                                   "line_no")
QUARANTINE_COLUMNS: tuple[str, ...] = ("file_name", "line_no", "line", "reason")


def _strict_time(text: Column) -> Column:
    """A timestamp_ntz for text exactly of the form yyyy-MM-dd HH:mm:ss naming a real time,
    otherwise NULL."""
    parts = [F.regexp_extract(text, TIME_PATTERN, i).cast("int") for i in range(1, 7)]
    well_formed = text.rlike(TIME_PATTERN)
    return F.when(well_formed, F.try_make_timestamp_ntz(*parts[:5], parts[5].cast("decimal(8,6)")))


def classify_lines(uploads: DataFrame, stations: DataFrame) -> DataFrame:
    """Every landed line with `status` ('skipped', 'bad' or 'good'), `reason` for bad lines,
    and the typed columns for good ones."""
    lines = uploads.dropDuplicates(["file_name", "line_no"])
    text = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    header_key = F.lower(F.regexp_replace(F.regexp_replace(text, "^\ufeff", ""), r"\s", ""))
    codes = stations.select(F.col("station_code").alias("_code"), F.col("station_id"))
    withcode = (lines.withColumn("_text", text).withColumn("_header_key", header_key)
                .withColumn("_code", F.regexp_extract("file_name", STATION_PATTERN, 1)))
    # The station dimension is small; the planner broadcasts it when its size allows.
    joined = withcode.join(codes, "_code", "left")

    fields = F.split(F.col("_text"), ",", -1)
    trimmed = [F.regexp_replace(F.get(fields, i), r"^\s+|\s+$", "") for i in range(FIELD_COUNT)]
    ts = _strict_time(trimmed[0])
    values, ok_values = {}, None
    for i, field in enumerate(S.UPLOAD_CSV.fields[1:], start=1):
        raw = trimmed[i]
        missing = F.lower(raw).isin(*MISSING_TEXTS)
        numeric = raw.rlike(NUMBER_PATTERN)
        values[field.name] = F.when(numeric, raw.cast(field.dataType))
        ok = missing | numeric
        ok_values = ok if ok_values is None else ok_values & ok

    # A file with no known station has only bad lines, its header and blank lines too.
    skipped = F.col("station_id").isNotNull() & (
        (F.col("_text") == "") | F.col("_text").startswith("#")
        | ((F.col("line_no") == 1) & (F.col("_header_key") == HEADER)))
    reason = (F.when(F.col("station_id").isNull(), REASON_STATION)
              .when(F.size(fields) != FIELD_COUNT, REASON_FIELDS)
              .when(ts.isNull(), REASON_TIME)
              .when(~ok_values, REASON_NUMBER))
    status = (F.when(skipped, "skipped").when(reason.isNotNull(), "bad").otherwise("good"))
    return joined.select(
        "file_name", "line_no", "line", "landed_at", "station_id",
        status.alias("status"), F.when(~skipped, reason).alias("reason"),
        ts.alias("datetime"), *[c.alias(n) for n, c in values.items()])


def first_deliveries(good: DataFrame) -> DataFrame:
    """Per (station_id, datetime), the line of the earliest-landed file, then the smallest
    line_no (then the file name, so equal landing times still give one answer)."""
    rows = good.select(*UPLOAD_COLUMNS, "landed_at")
    first = survivor_per_key(rows, ("station_id", "datetime"),
                             ("landed_at", "file_name", "line_no"), largest=False)
    return first.select(*UPLOAD_COLUMNS)


def typed_readings(classified: DataFrame) -> DataFrame:
    return first_deliveries(classified.filter(F.col("status") == "good"))


def quarantine(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("status") == "bad").select(*QUARANTINE_COLUMNS)


def file_report(classified: DataFrame) -> DataFrame:
    """Per file: lines, skipped, bad, good, and good lines kept (not beaten by an earlier
    delivery of the same station and hour)."""
    kept = (typed_readings(classified).groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("kept_lines")))
    per_file = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == "skipped").alias("skipped_lines"),
        F.count_if(F.col("status") == "bad").alias("bad_lines"),
        F.count_if(F.col("status") == "good").alias("good_lines"))
    return (per_file.join(kept, "file_name", "left")
            .select("file_name", "lines", "skipped_lines", "bad_lines", "good_lines",
                    F.coalesce("kept_lines", F.lit(0)).cast("bigint").alias("kept_lines")))
