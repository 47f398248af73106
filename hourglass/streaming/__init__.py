"""Structured Streaming form of the hourly rollup."""
