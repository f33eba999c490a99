"""Command-line entry points: ``python -m ripple.jobs``."""
