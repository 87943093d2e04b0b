"""Structured Streaming jobs.

Each job takes streaming DataFrames and an output directory, checkpoints to that directory, and
returns the started query. A restarted job resumes without losing or double-counting rows. No job
sets a watermark, so results are unaffected by out-of-order or late data.
"""
