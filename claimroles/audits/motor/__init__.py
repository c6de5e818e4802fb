"""Motor audits: incident types, vehicle links, shared roles, hire and first-party links."""
