"""Structured Streaming jobs, each a function of ``(spark, data_dir, store_dir=None, inbox=None)``.

A job processes the files available in its ``Inbox``, commits each micro-batch to the store and returns
the table it maintains. Called again with the same store, it resumes. Without an inbox it replays the log
archived in ``data_dir``. Each job needs its own store.

No job sets a watermark, because late-arriving requests must never be dropped.
"""
