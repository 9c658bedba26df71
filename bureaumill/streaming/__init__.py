"""Streaming jobs that incrementally update tables as deliveries arrive.

Deliveries can arrive months late and must still be processed, so these jobs don't use watermarks.
Job state is stored in narrow tables alongside the output and never includes report text.
"""
