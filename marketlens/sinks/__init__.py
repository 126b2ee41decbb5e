"""Writers for the partitioned lake, its manifest and CSV exports."""
