"""Analyses, grouped by subject.

Each consists of a DataFrame transformation and a query function taking `(spark, data_dir)` that
runs it on the Parquet tables in that directory. A `.sql` file named after the query holds the
equivalent reference SQL, and the tests compare the two results.
"""
