"""End-to-end jobs: extraction of raw snapshots and refinement into the published table."""
