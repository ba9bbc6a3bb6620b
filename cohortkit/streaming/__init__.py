"""Structured Streaming versions of the cohort jobs.

Claim and drug feeds are read as file streams from a landing folder, one
sub-folder per table, with files processed in arrival order. Every query keeps
its progress in a checkpoint folder, so a stopped job resumes where it left
off; sinks are either Spark's exactly-once file sink or foreachBatch writers
keyed by batch id, which a replayed batch overwrites with the same rows.
"""
