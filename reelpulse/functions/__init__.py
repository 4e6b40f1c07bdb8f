"""Column expressions shared by the operators.

Everything here builds Spark ``Column`` objects evaluated inside the JVM
(whole-stage code generation); only :mod:`reelpulse.functions.csvrecords`
falls back to an Arrow-batched pandas UDF, and only for CSV records that
contain quotes.
"""
