"""Composed jobs.  Each public ``*_job(spark, folder)`` reads the tables in
``folder`` and returns the job's result as a DataFrame; jobs that write files
put them in a fresh folder below the session's shared checkpoint folder."""
