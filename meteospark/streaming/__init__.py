"""Structured Streaming jobs that update tables incrementally.

Readings can arrive days or months late and must still be included, so no job uses a watermark. Each
job processes the available files and stops; rerunning it with the same ``out_dir`` processes only
new files. Every micro-batch is committed to a keyed table under its batch ID, so batches that Spark
replays after a restart are skipped.
"""
