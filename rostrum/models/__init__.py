"""Models trained on statements and pages."""
