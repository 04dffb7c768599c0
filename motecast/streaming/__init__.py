"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Arbitrarily late rows must be processed, so a watermark could never evict Spark-managed state. The jobs
persist their state in the output ``Store`` instead, and read back only the part affected by each micro-batch.
"""
