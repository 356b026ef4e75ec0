"""Default query parameters."""

from datetime import UTC, datetime

# Example salts. They are public and therefore insecure: pass your own for real data.
SALT = "0123456789abcdef0123456789abcdef"
NEXT_SALT = "fedcba9876543210fedcba9876543210"

# Timestamps of the snapshot and of its request table export. The change feed covers the interval between them.
NOW = datetime(2026, 1, 8, tzinfo=UTC)
REQUESTS_AS_OF = datetime(2025, 12, 28, tzinfo=UTC)
