"""The NumPy steps that operators run inside their tasks, on a few megabytes of text at a time."""
