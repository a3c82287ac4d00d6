"""Structured Streaming jobs over landing folders.

Every job reads a landing folder as a file stream (new files are new data, in
any order and batch size), keeps its state in a checkpoint under the shared
work folder, and writes with an exactly-once sink: the file sink's commit log,
or idempotent key replacement inside ``foreachBatch``.  Stopping and
restarting from the same checkpoint resumes where the job left off.
"""
