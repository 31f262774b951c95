"""Incremental versions of the analyses on Structured Streaming.

Sources are folders that receive new files over time. Each run processes the files not yet
seen (``availableNow``), in micro-batches of a bounded number of files, and records its progress
in a checkpoint folder, so a stopped run resumes where it left off. Results land in
batch-partitioned tables written with dynamic partition overwrite: a replayed micro-batch
replaces exactly its own output, so a restart neither loses nor double counts rows.
"""
