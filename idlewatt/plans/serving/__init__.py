"""Serving layer for the published star schema: filtering, pagination, previews and exports."""
