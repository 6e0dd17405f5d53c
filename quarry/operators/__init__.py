"""Operators over DataFrames: graphs, clustering, decomposition, filtering, factorization, rankings and state."""
