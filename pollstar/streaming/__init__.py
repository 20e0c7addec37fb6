"""Structured Streaming jobs over export files as they land.

Export files land in two folders, one per export layout.  Each trigger takes
whole files (``maxFilesPerTrigger``) in arrival order; ``foreachBatch`` sinks
write each micro-batch's output to a new folder and publish it with one
commit row per batch id, so a batch replayed after a restart is recognised and
skipped, and the checkpoint records which files were taken.
"""
