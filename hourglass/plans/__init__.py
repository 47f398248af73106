"""Composed jobs. Each public query function takes ``(spark, root)`` where ``root`` is the
folder holding the input tables, and returns a lazy DataFrame (some also write outputs)."""
