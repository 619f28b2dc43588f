"""The jobs.  Each public job is a function of ``(spark, root)`` that reads the
input tables under ``root`` and returns a DataFrame; the builders they use
take DataFrames so they compose into the end-to-end pipeline."""
