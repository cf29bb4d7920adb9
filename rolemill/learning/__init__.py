"""Models trained on warehouse tables. Spark aggregates the data; solvers use only the aggregates."""
