"""Jobs, organized by domain.

In each package, `queries` provides predefined runs of its jobs that take a SparkSession and a directory of
tables. The sibling `sql` module defines the expected results in plain DuckDB SQL; the tests compare the two.
"""
