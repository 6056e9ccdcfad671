"""Opponent graph analytics: connected components, communities, win paths and strength estimates.

Each node is an exact username across both sites. Games are first aggregated per player pair, and
every iteration is a join and an aggregation over those edges. Lineage is truncated by writing to
the shared scratch directory, so losing an executor only recomputes the current step. To limit
skew, messages to a high-degree node are aggregated before the shuffle, and that node's edges are
spread over many join tasks.
"""
