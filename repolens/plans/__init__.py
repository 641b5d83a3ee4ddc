"""Feature families, the feature table and snapshot maintenance."""
