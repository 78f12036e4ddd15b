"""The recipe catalogue: tag index, cleaning, suggestions per tag."""
