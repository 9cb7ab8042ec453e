"""Data quality checks for rule violations, implausible results and duplicate registrations."""
