"""The six reports, and the batch jobs that load snapshots, update tables and publish documents."""
