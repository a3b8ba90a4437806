"""Batch jobs.

Each job is a function `(spark, data_dir, **options) -> DataFrame`. Jobs that also write files accept
`out_dir` and write to a subdirectory named after the job before returning.
"""
