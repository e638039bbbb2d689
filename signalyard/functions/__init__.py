"""Scalar expression builders. They take and return Spark SQL strings, so they compose and run entirely in the JVM."""
