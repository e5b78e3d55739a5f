"""Home-care admissions and the related reports required by insurers."""
