"""Long-running Structured Streaming jobs over the probe topics."""
