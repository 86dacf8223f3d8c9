"""Table maintenance: loading files, merging batches and repairing misbooked trades."""
