"""Long-running streaming jobs.

Each job resumes from its `checkpoint` directory without data loss or duplicates, and returns a running query to
pass to `supervise`. `interval` is the trigger interval, or `None` to process all available data and stop.
"""
