"""DataFrame operators: each takes DataFrames and returns a DataFrame, built from Spark SQL expressions."""
