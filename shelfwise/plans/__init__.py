"""Runnable warehouse jobs.

Every job takes ``(spark, source_dir)`` -- a session and the folder holding
the raw tables -- plus keyword parameters with the nightly run's defaults,
and returns its result as a DataFrame.  Jobs that write (loads, snapshots,
change tables) write into a fresh folder below ``spark.checkpoint.dir`` and
return what they wrote, read back from storage.
"""
