"""The study's batch jobs.

A job is a function `job(spark, data_dir, **options)` that returns its result as a DataFrame. See
`shiftgauge.run.Run` for the options. The other functions are the DataFrame transformations that
make up the jobs, and are reused by the study build and the streaming jobs.
"""
