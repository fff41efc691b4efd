"""Structured Streaming jobs: continuous ingest, running counts and scoring.

Every stream keeps its progress in a checkpoint folder, so a stopped job
restarted with the same folder resumes where it stopped without losing or
repeating input.  Sinks are exactly-once: the built-in file sink, or
``foreachBatch`` writers that put every batch attempt in its own folder and
append a commit record after it, with readers keeping one committed attempt
per batch; nothing written is ever deleted.
"""
