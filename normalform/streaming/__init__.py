"""Structured Streaming jobs: the incremental versions of the batch jobs.

Every job reads its input with ``readStream``, keeps progress in a
checkpoint folder and writes its outputs so that a restart after a stop
neither loses nor repeats input: redeliveries are dropped by a streaming
deduplication whose state lives in the checkpoint, and ``foreachBatch``
outputs are named by batch id, so a replayed batch rewrites the same files.
"""
