"""Column expressions for timestamps, numbers, CSV cells, JSON bodies, confusion counts, histograms and p-values.

They use only Spark's built-in functions, so they run in the JVM. Like the built-ins, most also accept a column name.
"""
