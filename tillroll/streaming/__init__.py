"""Structured Streaming jobs over landing folders, restartable from checkpoints.

Every job reads a folder as a file stream, keeps its state in a
checkpoint folder (which must be on shared storage), and writes each
micro-batch with ``foreachBatch`` into ``<table>/batch_id=<n>`` using
overwrite mode.  A batch replayed after a crash rewrites its own folder,
so restarts never lose or duplicate rows.
"""
