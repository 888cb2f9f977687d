"""Feature extraction, model fitting and evaluation on ``pyspark.ml``, with exact metrics as DataFrame aggregates."""
