"""Pseudonymisation, with helpers that keep pseudonyms and salts out of logs."""

import re

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, concat, lit, sha2, substring, when

from wardlake.functions.basics import ColumnOrName, as_column, is_non_empty

MIN_SALT_LENGTH = 32
MASK_PREFIX_LENGTH = 16


def require_strong_salt(salt: str) -> None:
    """Reject short salts. Patient ids are easy to enumerate, so a guessable salt makes pseudonyms reversible."""
    if len(salt) < MIN_SALT_LENGTH:
        raise ValueError(f"the salt must have at least {MIN_SALT_LENGTH} characters")


def pseudonym(patient_id: ColumnOrName, salt: str) -> Column:
    """Return the lowercase hex SHA-256 of the id followed by the salt. Nulls propagate; ids are not normalised.

    The salt is passed as a scalar subquery because a literal would appear in every query plan and event log.
    """
    salt_subquery = (
        SparkSession.active().createDataFrame(pa.table({"salt": [salt]})).scalar()
    )
    return sha2(concat(as_column(patient_id), salt_subquery), 256)


def is_pseudonym(col: ColumnOrName) -> Column:
    """Return true if the string is exactly 64 lowercase hex digits. The result is never null."""
    return coalesce(as_column(col).rlike(r"\A[0-9a-f]{64}\z"), lit(False))


def mask_pseudonym(col: ColumnOrName) -> Column:
    """Truncate a pseudonym to a recognisable prefix for logging. Return null for null or empty input."""
    return when(
        is_non_empty(col), concat(substring(col, 1, MASK_PREFIX_LENGTH), lit("..."))
    )


def describe_error(error: Exception) -> str:
    """Format an error and its causes for logging and storage, dropping stack frames and masking pseudonyms."""
    lines = (line for line in str(error).splitlines() if not line.startswith("\t"))
    message = f"{type(error).__name__}: {' '.join(lines)}"
    return re.sub(
        r"[0-9a-fA-F]{64}", lambda match: match[0][:MASK_PREFIX_LENGTH] + "...", message
    )
