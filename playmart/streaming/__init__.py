"""Structured Streaming jobs over arriving JSON log files.

Files of raw lines (file_path, line_no, line) land in a folder. A file-source
stream picks them up; each micro-batch is applied with ``foreachBatch`` to tables
whose writes are keyed by batch id, so a replayed batch overwrites its own output
and a restart from the checkpoint neither loses nor repeats a line.

State lives in tables, not in the state store: there is no watermark, because no
late event may be dropped. Aggregates are kept as per-batch partial rows over the
exactly-once event table and merged when read (counts and sums add, minima and
maxima combine, distinct counts run over deduplicated (key, user) pairs), so a
batch touches only its own rows and late events update the earlier windows
they belong to.
"""
