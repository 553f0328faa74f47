"""Data marts for the two dashboards and the datasets shown on their pages."""
