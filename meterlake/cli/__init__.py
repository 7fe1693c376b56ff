"""Command-line interface with one command per job, for scheduled or manual runs."""
