"""Column expressions shared by the analyses; all are built-in Spark functions
except the Unicode clean-up of city names, a vectorised pandas UDF."""
