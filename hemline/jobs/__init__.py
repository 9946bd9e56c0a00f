"""End-to-end batch jobs. Each takes input paths, publishes outputs and logs a report."""
