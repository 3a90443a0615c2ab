"""Single-column expressions built as Spark SQL strings. Nothing here triggers a Spark job.

Strings are used because the expressions are repeated for every column of a table. Each ``Column``
method makes several Py4J calls, which adds up to seconds of planning on a hundred columns, whereas
a string reaches the JVM in one call. Catalyst gets the same expressions either way.
"""
