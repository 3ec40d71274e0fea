"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write output use a new scratch folder, so runs are independent of each other. To keep the outputs, call
the job in `touchline.plans` or `touchline.streaming` with your own output directory.

Where a result can be expressed in SQL, a `..._SQL` constant next to the query holds the DuckDB equivalent, over views
named after the input tables. The tests use these as reference implementations, so they favour readability over speed.
"""
