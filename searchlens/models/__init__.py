"""Models for classification, clustering, nearest-neighbour search and forecasting."""
