"""Pipeline jobs, with one package per layer or subject area.

Each module contains transformations over DataFrames and tables, and queries that take
``(spark, data_dir)`` and run those transformations on a recorded feed. If a query's result can be
expressed in SQL, a ``.sql`` file named after the query is in the same directory.
"""
