"""Fixed-schema readers of the input tables and the file and table sinks."""
