"""Structured Streaming jobs that process capture files as they arrive in a folder."""
