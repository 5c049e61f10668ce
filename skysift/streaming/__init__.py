"""Incremental jobs on Structured Streaming.

Each run processes the files that arrived since the last run with the same ``out_dir`` and then
stops. No job sets a watermark, so late-arriving rows are never dropped.
"""
