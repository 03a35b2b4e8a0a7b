"""Panel, pair, distance, score, view and group operators."""
