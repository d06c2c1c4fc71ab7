"""Structured Streaming jobs.

Each job processes the files available in its input directory, updates its tables in `output_dir`
and returns the current result. Rerunning with the same `output_dir` resumes from the checkpoint.
Set `every` to a trigger interval, such as "1 hour", to keep the job running instead.
"""
