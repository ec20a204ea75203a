"""End-to-end jobs: ingest, clean, roll up, publish, and the monthly batch."""
