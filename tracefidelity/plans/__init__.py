"""The check catalog and the plans that score, report and export evaluations."""
