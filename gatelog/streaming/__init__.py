"""Structured Streaming forms of the log jobs.

``common`` reads the log as a stream in arrival order and runs queries to
completion; ``jobs`` holds the streaming jobs.
"""
