"""Data sources and sinks: the paginated feed, the raw table, the star schema and exports."""
