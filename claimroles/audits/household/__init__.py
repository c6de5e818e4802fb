"""The household audit: dangling incidents, missing exposures, vehicle roles and shared roles."""
