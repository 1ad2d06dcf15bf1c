"""Preparing text for training language models, as Spark jobs.

Every operator takes and returns DataFrames. Work inside tasks is vectorised
with numpy over Arrow batches; Spark partitions, shuffles and restarts it.
"""
