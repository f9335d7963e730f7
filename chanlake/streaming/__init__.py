"""Structured Streaming jobs: continuous lake loading and raw-table streams.

All run with ``trigger(availableNow=True)``: they process every file that is
available, in micro-batches, then stop; the checkpoint remembers what was
done, so the next start resumes where the last one ended.
"""
