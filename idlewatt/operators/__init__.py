"""Generic DataFrame operators, parameterized by column name and independent of the outage domain.

All of them assume skewed data, where a single key may hold a large share of the rows. Each group is
either pre-aggregated before the shuffle, so that the date range bounds its size, or split across
many tasks.
"""
