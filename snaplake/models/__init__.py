"""Models that impute missing directory values and flag suspicious records and runs."""
