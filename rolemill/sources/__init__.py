"""Data sources and sinks: file systems, the warehouse, landing files and exports."""
