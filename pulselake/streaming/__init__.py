"""Structured Streaming versions of the jobs.

Each stream reads a raw table as a file stream, removes repeated records with
checkpointed de-duplication state, and hands every micro-batch to the same
``DataFrame -> DataFrame`` operators the batch jobs use. Micro-batch output
lands in a folder named after the batch id and is overwritten when Spark
replays that batch after a failure, so restarts neither lose nor repeat rows.
"""
