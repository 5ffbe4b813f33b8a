"""Ready-made jobs. Each takes a session and the folder of the input tables and returns a DataFrame.

Jobs that store something also take ``output_dir``. The ``*_sql`` modules state the same results as
plain DuckDB SQL, by brute force where the jobs are clever, and the tests compare the two.
"""
