"""Jobs of (spark, root): each reads the raw tables under ``root`` and returns a DataFrame.

Jobs that write tables put them in a fresh folder under ``spark.checkpoint.dir``
and return what they wrote, read back.  Next to most jobs is a SQL text that
states the same result over the raw tables, used as an independent check.
"""
