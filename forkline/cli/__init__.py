"""Command-line interface with one subcommand per job. Paths come from options or environment variables."""
