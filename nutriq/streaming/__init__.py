"""Structured Streaming jobs. Each job stores its checkpoints in a single folder and resumes from it on restart."""
