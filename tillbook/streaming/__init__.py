"""Streaming jobs that update tables incrementally as data arrives.

Corrections can arrive years late, so no watermark could ever evict state, and a state store would
end up holding the full history. State is therefore kept in published tables: each increment produces
one snapshot, which contains both the job's output and its state.
"""
