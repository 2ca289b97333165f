"""Structured Streaming jobs: profiling uploads as they arrive, and processing chat events
and fetched files as streams. Each runs with a checkpoint and writes its results once per
micro-batch, so a restart neither loses nor repeats input."""
