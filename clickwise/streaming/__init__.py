"""Structured Streaming jobs over a click message log (Kafka topic or a folder of log files)."""
