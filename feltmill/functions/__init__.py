"""Column-level expression helpers.

Most helpers take and return Spark SQL expression strings. Strings compose in both lambda functions and
``spark.sql``, and a long expression needs a single JVM call instead of one per operator.
"""
