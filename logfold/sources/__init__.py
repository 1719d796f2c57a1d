"""Data sources and sinks: stored logs, output directories and broker topics."""
