"""Approximate summaries, for when an exact answer is not worth shuffling a whole table."""
