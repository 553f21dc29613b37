"""Structured Streaming forms of the jobs: sources, stateful operators and sinks.

Every job here is started with a checkpoint location so that it resumes
after a stop.  Sinks written from ``foreachBatch`` overwrite the folder of
their batch id, so a retried batch replaces its own output instead of adding
to it.
"""
