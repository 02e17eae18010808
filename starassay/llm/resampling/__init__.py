"""Importance resampling of documents to match a target distribution.

See Xie, Santurkar, Ma and Liang, "Data Selection for Language Models via Importance Resampling"
(NeurIPS 2023).
"""
