"""DataFrame -> DataFrame jobs over snapshots, changes, dimensions and text."""
