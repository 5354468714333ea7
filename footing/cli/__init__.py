"""Command-line interface: one subcommand per job, with inputs and outputs passed as options."""
