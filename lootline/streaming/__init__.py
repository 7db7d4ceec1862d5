"""Structured Streaming jobs. Each resumes after a restart and produces exact results however late its data arrives."""
