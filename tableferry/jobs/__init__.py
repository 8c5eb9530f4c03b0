"""Ready-made jobs for a network operator's warehouse and customer database.

Every job takes a session and the folder of the operator's Parquet tables, and returns a DataFrame.
Jobs that publish do so into a new folder of the shared scratch space and return what they read
back, so a migration can be rehearsed any number of times. Beside most jobs stands the same result
in DuckDB SQL, against which the tests compare it.
"""
