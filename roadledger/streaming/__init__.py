"""Structured Streaming versions of the loads and monitors.

Every stream keeps its progress in a checkpoint folder, so a restarted
stream resumes after the last committed micro-batch without losing or
repeating input.  Results that are whole tables (running counts) are
rewritten from the stream's state on each micro-batch, which makes a
replayed micro-batch harmless.
"""
