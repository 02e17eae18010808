"""Algorithms on the bipartite graph of accounts and the repositories they starred.

``stars`` is the materialized output of ``get_first_stars``: one ``(actor, repo, star_time)`` row
per edge. Each iteration consists of joins and aggregations whose result is written to the shared
checkpoint directory.
"""
