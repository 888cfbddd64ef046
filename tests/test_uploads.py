"""Line rules of uploaded CSV files, on lines made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from airlytics.operators import uploads as U

GOOD = "2024-01-01 05:00:00,12.5,30,20,0.4,2,11,-1,80,2.5,0"


def classify(spark, lines, station_code="ST0001"):
    rows = [(f"incoming/{station_code}/2024-01-01.csv", i + 1, text, "2024-01-02 00:00:00")
            for i, text in enumerate(lines)]
    df = (spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at string")
          .withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz")))
    stations = spark.createDataFrame([(1001, "ST0001")], "station_id long, station_code string")
    return U.classify_lines(df, stations).orderBy("line_no").collect()


def test_line_rules(spark):
    lines = [
        "\ufeffDATETIME, PM25, PM10, NO2, CO, SO2, O3, TEMP, RH, WIND, RAIN",  # header with BOM
        GOOD,
        "  " + GOOD + " \r",                                  # spaces and a carriage return
        "2024-01-01 06:00:00,NA,nan,n/a,,-999,11,2,80,2.5,0",  # missing texts and codes
        "2024-01-01 07:00:00,12,5,30,20,0.4,2,11,-1,80,2.5,0",  # decimal comma adds a field
        "2024-02-30 01:00:00,1,2,3,4,5,6,7,8,9,10",            # impossible date
        "01/01/2024 08:00,1,2,3,4,5,6,7,8,9,10",               # day-first date
        "2024-01-01 09:00:00,1,2,3",                           # too few fields
        "2024-01-01 10:00:00,abc,2,3,4,5,6,7,8,9,10",          # not a number
        "# exported by logger",
        "",
        "datetime,pm25,pm10,no2,co,so2,o3,temp,rh,wind,rain",  # a header not on line 1
    ]
    got = classify(spark, lines)
    status = [r.status for r in got]
    assert status == ["skipped", "good", "good", "good", "bad", "bad", "bad", "bad", "bad",
                      "skipped", "skipped", "bad"]
    assert [r.reason for r in got][4:9] == [U.REASON_FIELDS, U.REASON_TIME, U.REASON_TIME,
                                            U.REASON_FIELDS, U.REASON_NUMBER]
    missing = got[3]
    assert (missing.pm25, missing.pm10, missing.no2, missing.co, missing.so2) == (
        None, None, None, None, -999.0)
    assert got[1].temp == -1.0 and got[1].pm25 == 12.5


def test_second_sixty_is_no_time_and_tabs_are_trimmed(spark):
    got = classify(spark, ["2024-01-01 10:00:60,1,2,3,4,5,6,7,8,9,10",
                           "2024-01-01 10:00:59,\t1 ,2,3,4,5,6,7,8,9,10"])
    assert [(r.status, r.reason) for r in got] == [("bad", U.REASON_TIME), ("good", None)]
    assert got[1].pm25 == 1.0


def test_unknown_station_makes_every_line_bad(spark):
    got = classify(spark, ["datetime,pm25,pm10,no2,co,so2,o3,temp,rh,wind,rain", GOOD, ""],
                   station_code="ST9999")
    assert {r.status for r in got} == {"bad"}
    assert {r.reason for r in got} == {U.REASON_STATION}


def test_first_delivery_wins(spark):
    rows = [("incoming/ST0001/2024-01-01.csv", 2, GOOD, "2024-01-02 00:00:00"),
            ("incoming/ST0001/2024-01-01_resend.csv", 2, GOOD.replace(",12.5,", ",99,"),
             "2024-01-05 00:00:00"),
            ("incoming/ST0001/2024-01-01.csv", 7, GOOD.replace(",12.5,", ",55,"),
             "2024-01-02 00:00:00")]
    df = (spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at string")
          .withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz")))
    stations = spark.createDataFrame([(1001, "ST0001")], "station_id long, station_code string")
    classified = U.classify_lines(df, stations)
    kept = U.typed_readings(classified).collect()
    assert len(kept) == 1 and kept[0].pm25 == 12.5 and kept[0].line_no == 2
    report = {r.file_name: r for r in U.file_report(classified).collect()}
    assert report["incoming/ST0001/2024-01-01.csv"].kept_lines == 1
    assert report["incoming/ST0001/2024-01-01_resend.csv"].kept_lines == 0
