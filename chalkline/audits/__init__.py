"""Data quality audits for dropped records, inconsistencies and possible misconduct."""
