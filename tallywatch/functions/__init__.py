"""Column expressions as Spark SQL strings. All use Spark's built-in functions and run in the JVM.

A SQL string reaches the JVM in a single call, whereas ``Column`` operators need several calls per
expression node. Those calls would dominate the planning time of a cycle or micro-batch.
"""
