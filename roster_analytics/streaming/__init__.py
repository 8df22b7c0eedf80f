"""Structured Streaming jobs that consume the fetch log during a crawl.

Log rows can be duplicated or arrive days late, and none may be dropped, so no job sets a
watermark. Each job stores its checkpoint and tables in its own directory under `output_dir` and
resumes from there on restart.
"""
