"""Reusable DataFrame building blocks."""

from ledgerline.operators.joins import at_most, attach, bounded_broadcast
from ledgerline.operators.numbering import number_by_unique_key, number_in_order
from ledgerline.operators.ranking import ranked_top_k, top_k, top_k_per_group

__all__ = [
    "at_most",
    "attach",
    "bounded_broadcast",
    "number_by_unique_key",
    "number_in_order",
    "ranked_top_k",
    "top_k",
    "top_k_per_group",
]
