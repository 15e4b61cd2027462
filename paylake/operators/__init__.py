"""Reusable DataFrame operators."""

from paylake.operators.dense_ids import assign_dense_ids
from paylake.operators.joins import broadcast_if_small, is_small, null_safe_join_condition
from paylake.operators.identity import identity_struct, headcount

__all__ = ["assign_dense_ids", "broadcast_if_small", "is_small", "null_safe_join_condition", "identity_struct",
           "headcount"]
