"""Column expressions. Every function takes and returns ``pyspark.sql.Column`` objects and stays
inside the JVM (no Python UDFs), so whole-stage code generation covers them."""
