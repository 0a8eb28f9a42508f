"""Structured Streaming jobs: landing raw lines by day, collecting client
batches, and classifying posts as they arrive.

Every job takes a streaming DataFrame with ``line_id``, ``arrived_at``,
``channel`` and ``value`` columns (any source: files, a message bus), writes
through a checkpointed sink, and is restartable: a stopped query resumes
from its checkpoint without losing or repeating output.
"""
