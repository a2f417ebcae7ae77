"""Column expressions shared by the plans. Each returns a pyspark Column."""
