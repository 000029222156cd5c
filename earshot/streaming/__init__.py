"""Streaming jobs. Each processes all available input files and returns its current result.

When rerun with the same ``output`` directory, a job resumes from its checkpoint and reads only new
files. Source data can arrive arbitrarily late, so no watermarks are set and late rows are kept.
"""
