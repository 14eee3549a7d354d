"""Column expressions that use only built-in Spark functions and run in the JVM.

The functions take a column name or any other SQL expression as a string. Each rule is passed to Spark
as a single expression, which is much faster to plan than the equivalent chain of Column API calls.
"""
