"""Reports and research tables, implemented as DataFrame transformations."""
