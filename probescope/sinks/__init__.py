"""Writers: CSV reports, broker records, change logs and dashboard telemetry."""
