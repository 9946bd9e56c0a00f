"""Nearest-neighbor search over image embeddings, and the forecasts and features built on it."""
