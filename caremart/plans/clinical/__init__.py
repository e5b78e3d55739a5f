"""Clinical fact tables: events, diagnoses, consultations, measurements and cohorts."""
