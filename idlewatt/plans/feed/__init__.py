"""Fetch the paginated feed and process the landed responses."""
