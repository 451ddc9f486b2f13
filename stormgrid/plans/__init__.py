"""End-to-end jobs: the daily tables built, written and, where a job runs long, resumable."""
