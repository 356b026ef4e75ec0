"""Command-line interface with one subcommand per job and one for the built-in queries."""

from wardlake.cli.app import main

__all__ = ["main"]
