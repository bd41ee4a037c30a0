"""Data sources and sinks: exports, the landing zone, the warehouse and the data generator."""
