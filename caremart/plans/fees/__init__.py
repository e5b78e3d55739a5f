"""Fees paid to professionals for slots and visits."""
