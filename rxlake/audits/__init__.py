"""Audits of raw deliveries, cleaning results, training labels and logs."""
