"""Nearest-neighbour joins by Euclidean distance."""
