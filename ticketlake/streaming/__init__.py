"""Structured Streaming versions of the load: fetched rows or landed pages read as a stream and
applied per micro-batch, exactly once, by ``foreachBatch`` sinks."""
