"""Workforce jobs covering employees, contractors and attrition."""
