"""Structured Streaming jobs. Each processes late data and resumes from its output folder."""
