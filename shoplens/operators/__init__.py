"""Reusable DataFrame operators: windows, ranking, sequences, caps, joins, distinct counts."""

from shoplens.operators.caps import cap_summary, capped, first_over_cap
from shoplens.operators.followed_by import next_target
from shoplens.operators.joins import band_join, numbered, pair_in_order
from shoplens.operators.lateness import arrival_watermark, keep_on_time, late_rows
from shoplens.operators.ranking import top_n
from shoplens.operators.sequences import anchored_bursts, carry_forward, strict_runs, with_context
from shoplens.operators.sessions import session_starts
from shoplens.operators.windows import cover_counts, hopping_counts, tumbling_end

__all__ = [
    "cap_summary", "capped", "first_over_cap",
    
    "next_target",
    "band_join", "numbered", "pair_in_order",
    "arrival_watermark", "keep_on_time", "late_rows",
    "top_n",
    "anchored_bursts", "carry_forward", "strict_runs", "with_context",
    "session_starts",
    "cover_counts", "hopping_counts", "tumbling_end",
]
