"""Read-only reports, views and audits over the feedback tables."""
