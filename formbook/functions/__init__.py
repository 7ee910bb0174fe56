"""Column expressions that use only built-in Spark functions and run in the JVM.

Longer expressions are written in SQL and take SQL operands, usually just a column name. A SQL
string needs one Py4J call, whereas each ``Column`` operation needs about a dozen.
"""
