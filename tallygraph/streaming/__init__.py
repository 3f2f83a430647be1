"""Restartable Structured Streaming consumers that write each message exactly once.

Each consumer stores its checkpoint and tables under one output directory. Restarting it with the same
directory resumes from the checkpoint.
"""
