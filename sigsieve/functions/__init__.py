"""Scalar and aggregate expressions built as Spark SQL strings.

Each function takes a SQL string (a quoted column or any expression) and returns one, for use in
``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``. Most are applied to dozens of features
or thousands of tree nodes at once. Building these as ``Column`` objects takes seconds, since every
operator is a JVM call; a SQL string needs one call and produces the same plan.
"""
