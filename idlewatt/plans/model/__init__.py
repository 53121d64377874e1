"""Transform daily reports into outage events and model them as a star schema."""
