"""Structured Streaming jobs that keep tables current as exports arrive.

Every job reads a folder of arriving parquet export files with a checkpointed
file stream and hands each micro-batch to ``foreachBatch``, which commits the
batch's output as a version tagged with the batch id. A batch that Spark
replays after a restart finds its tag already committed and writes nothing,
so restarts neither lose nor double rows.
"""
