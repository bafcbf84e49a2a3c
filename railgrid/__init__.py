"""railgrid: static railway timetable feeds on Spark.

Loads the ten tables of a static timetable feed into typed stored tables with
the loader's rules (empty text is NULL, first row per key wins, new keys are
appended), checks them, and answers operational questions as lazy Spark
DataFrames. Every public query function takes ``(spark, feed_dir, ...)``
where ``feed_dir`` holds one ``<table>.parquet`` per feed table.
"""

__version__ = "0.1.0"
