"""Monthly follow-up of patients in the chronic respiratory programme."""
