"""Multi-step batch jobs: the traffic report and incremental loads."""
