"""Analytics reports on the shop's data.

Each report is a function that takes a ``Shop`` and returns a DataFrame, followed by its ``(spark, data_dir)`` entry point.
Customers are identified by lowercased email, and categories by exact name.
"""
