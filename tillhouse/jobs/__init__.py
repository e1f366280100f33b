"""Restartable batch jobs with the signature ``(spark, data_dir, store_dir=None, ...)``.

A job reads its input from ``data_dir``, commits its output to the store at ``store_dir`` and returns its
result. Tables already in the store take precedence over those in ``data_dir``, so runs are incremental.
Without a ``store_dir`` the job is a dry run whose output is discarded when the application ends.
"""
