"""Structured Streaming jobs over record streams (topic, partition, offset, key, value, ts).

Stream logic is the same column logic as the batch jobs.  Outputs go
through ``foreachBatch`` into folders named by batch id, overwritten when a
batch is retried, so every sink is idempotent; state and progress live in
the query's checkpoint, so a restarted query resumes where it stopped.
"""
