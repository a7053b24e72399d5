"""End-to-end jobs: typed scans, an analysis, the warehouse write and read-back."""
