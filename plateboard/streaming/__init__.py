"""Structured Streaming jobs over a watched folder of JSON-lines feed files.

A file's tick comes from the feed manifest, joined on the file's name (its
path inside the watched folder).  Each micro-batch is handled in
``foreachBatch``: ranking needs whole-batch operations (window functions,
sorts) that Spark does not run on a streaming DataFrame outside complete
mode, and complete mode would accumulate across batches.  Every per-batch
write overwrites its own output folder, so a batch replayed after a failure
replaces its earlier output instead of adding to it.
"""
