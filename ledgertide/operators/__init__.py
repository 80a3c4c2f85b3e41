"""Analyses implemented as DataFrame transformations.

Transactions and transfers must have lowercase, `0x`-prefixed addresses and hashes, as produced
by `Dataset` and the decoders. Inputs may contain duplicate rows.
"""
