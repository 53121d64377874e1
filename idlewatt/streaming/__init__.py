"""Structured Streaming jobs that update tables as new files land.

Late reports are always processed, so no job uses a watermark. Each job stores its checkpoint in
its output directory and resumes from it when restarted with the same directory.
"""
