"""Star schema, analyses, dashboards, RFM, findings and warehouse jobs."""
