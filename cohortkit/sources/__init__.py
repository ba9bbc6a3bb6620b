"""Readers for the claim, drug, beneficiary and code-list inputs."""

from cohortkit.sources.tables import (
    SCHEMAS,
    ClaimInputs,
    ClaimSource,
    claim_sources,
    load_inputs,
    read_table,
)

__all__ = ["SCHEMAS", "ClaimInputs", "ClaimSource", "claim_sources", "load_inputs", "read_table"]
