"""Structured Streaming jobs that update tables as shipment records arrive.

Records can arrive months late and supersede an order that was already counted, so these jobs don't
set watermarks or drop late data. Each job keeps its tables and checkpoint in one folder and
resumes from there. Results are independent of arrival order, batching and restarts.
"""
