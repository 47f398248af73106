"""Command-line entry points (``python -m hourglass.jobs.<name>``)."""
