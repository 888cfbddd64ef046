"""airlytics: Spark jobs for hourly air-quality sensor readings.

Cleaning and indexing of delivered readings, AQI reports, model training and scoring,
CSV upload ingestion and streaming upkeep of the current tables. Jobs live in
`airlytics.plans` and take (spark, folder of input tables).
"""
