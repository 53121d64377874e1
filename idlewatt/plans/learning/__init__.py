"""Distribution fitting, prediction and peer-group clustering on the published outage events."""
