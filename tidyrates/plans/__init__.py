"""Composed jobs: the cleaning stages and the queries built on them."""
