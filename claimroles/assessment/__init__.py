"""Load assessment reports: dropped records, data volumes and downstream readiness."""
