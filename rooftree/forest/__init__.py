"""Random forest training, tuning, inspection and inference as Spark jobs."""
