"""Data sources and sinks: input tables, landing folders, the warehouse and CSV feeds."""
