"""Business reports and data audits, implemented as DataFrame transformations."""
